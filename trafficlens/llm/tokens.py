"""Tokenising whole texts inside Spark tasks, and spans written as text."""

from __future__ import annotations

import bisect
import functools
import hashlib
import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"

# Ids are handed around as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Punctuation that ends many words. The vocabulary's own splitting rule always cuts
# between letters and these marks, so each part can be looked up by itself.
_MARKS = ".,;:!?#*$%&"


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a BPE vocabulary that drops white space and encodes each word by itself.

    Words repeat, so their ids are remembered. Both memories are emptied when
    full, which bounds a worker's memory and changes no result.
    """

    def __init__(self, path: str, words: int = 400_000, stems: int = 700_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._limits = (words, stems)
        self._words: dict[str, bytes] = {"": b""}
        self._stems: dict[str, bytes] = {"": b""}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self._closes_word = np.zeros(self.size, bool)
        self._closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE)

    def _direct(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _learn_stems(self, stems: list[str]) -> None:
        """Encode lower-case letter runs together; the ids of each end with a word-closing token."""
        ids = self._ids(" ".join(stems))
        ends = np.flatnonzero(self._closes_word[ids]) + 1
        if len(ends) != len(stems):
            self._stems.update((s, self._direct(s)) for s in stems)
            return
        raw, start = ids.tobytes(), 0
        for stem, end in zip(stems, (ends * ID_TYPE.itemsize).tolist()):
            self._stems[stem] = raw[start:end]
            start = end

    def _learn(self, words: set[str]) -> None:
        if len(self._stems) > self._limits[1]:
            self._stems = {"": b""}
        parts, fresh = {}, set()
        for word in words:
            stem = word.rstrip(_MARKS)
            marks = word[len(stem) :]
            lowered = stem.lower()
            # A capital sigma is lowered by its place in the word, which the vocabulary does not do.
            if stem.isalpha() and lowered.isalpha() and "Σ" not in word:
                parts[word] = lowered, marks
                if lowered not in self._stems:
                    fresh.add(lowered)
                if marks not in self._stems:
                    self._stems[marks] = self._direct(marks)
            else:
                self._words[word] = self._direct(word)
        if fresh:
            self._learn_stems(list(fresh))
        for word, (stem, marks) in parts.items():
            self._words[word] = self._stems[stem] + self._stems[marks]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text (None: empty), without special tokens."""
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self._words.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        if gaps:
            if len(self._words) > self._limits[0]:
                self._words = {"": b""}
            self._learn({words[i] for i in gaps})
            for i in gaps:
                found[i] = self._words[words[i]]
        return b"".join(found)


class Remembered(dict):
    """Values of a function of a word, kept for repeated words. Emptied when full, which changes no result."""

    def __init__(self, compute: Callable[[str], Any], limit: int = 400_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word: str) -> Any:
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._compute(word)
        return value

    def all(self, words: list[str], dtype: type) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, with its memory kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


EDGE_MARKS = ".,;:!?\"'()[]{}<>#*$%&|=-_"


def plain_word(word: str) -> str:
    """Lower case, without punctuation at either end (a word of punctuation alone stays)."""
    return word.strip(EDGE_MARKS).lower() or word


Span = tuple[int, int, str]  # start, end (exclusive) in code points, kind


def ordered_spans(spans: Iterable[Span], kinds: Iterable[str]) -> Iterator[str]:
    """``kind:start:end`` of each span by start, then kind in the given order, then end."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return (f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], rank[s[2]], s[1])))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def clear_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``."""
    taken = sorted(taken)
    starts = [s[0] for s in taken]
    reach = [0, *itertools.accumulate((s[1] for s in taken), max)]
    return [s for s in spans if reach[bisect.bisect_left(starts, s[1])] <= s[0]]
