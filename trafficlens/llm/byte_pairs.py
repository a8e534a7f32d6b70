"""Byte-level BPE: whole texts to token ids and back, from a tokenizer file.

Words repeat, so each is merged once and its ids are remembered. The new words
of many texts are merged together: their symbols lie in one flat array, and a
round merges every word's lowest-ranked pair at once. A pair's rank is found by
binary search over the sorted keys of all mergeable pairs.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tokens import ID_TYPE

# How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Code points whose class depends on the Unicode version that a library was built with.
UNASSIGNED = regex.compile(r"\p{Cn}")

# A word always starts at a space behind another character, so long texts may be cut there.
WORD_END = regex.compile(r"\S(?= )")

STRETCH = 250_000
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if it is visible, else the next from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _stored(path: str) -> dict[str, Any]:
    with open(path, encoding="utf-8") as source:
        return json.load(source)


class Decoder:
    """The bytes of every token, added ones included."""

    def __init__(self, path: str):
        stored = _stored(path)
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self._bytes = {i: bytes(to_byte[c] for c in token) for token, i in stored["model"]["vocab"].items() if all(c in to_byte for c in token)}
        self._bytes |= {token["id"]: token["content"].encode() for token in stored["added_tokens"]}

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids. Unknown ids give nothing, bytes that are no UTF-8 give U+FFFD."""
        return b"".join([self._bytes.get(i, b"") for i in ids]).decode("utf-8", "replace")


class BytePairs:
    """One vocabulary with its merges. The memory of words is emptied when full, which changes no result."""

    def __init__(self, path: str, words: int = 200_000):
        from tokenizers import pre_tokenizers

        stored = _stored(path)
        model, added = stored["model"], stored["added_tokens"]
        before = stored["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or stored["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError(f"added tokens that depend on their surroundings are not supported: {path}")
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        ids: dict[str, int] = model["vocab"]
        characters = byte_characters()
        self._of_byte = np.array([ids[c] for c in characters], np.int64)

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, whole = (np.array([ids[t] for t in side], np.int64) for side in (*zip(*pairs), ["".join(p) for p in pairs]))
        self._base = max(ids.values()) + 1
        keys = left * self._base + right
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._merged = whole

        self._added = {token["content"]: np.array([token["id"]], ID_TYPE).tobytes() for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self._known: dict[str, bytes] = {}
        self._limit = words

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self._base + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], _NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word (none of them empty)."""
        symbols = self._of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[bytes] = [b""] * len(words)
        # rank[i] belongs to the pair of symbols i and i + 1; a word's last symbol has none.
        rank = np.full(len(symbols), _NO_RANK)
        rank[:-1] = np.where(word[:-1] == word[1:], self._rank(symbols[:-1], symbols[1:]), _NO_RANK)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            final = lowest == _NO_RANK
            if final.any():
                raw = symbols.astype(ID_TYPE).tobytes()
                for w, start, n in zip(word[starts[final]].tolist(), starts[final].tolist(), lengths[final].tolist()):
                    done[w] = raw[start * ID_TYPE.itemsize : (start + n) * ID_TYPE.itemsize]
                open_ = np.repeat(~final, lengths)
                symbols, word, rank = symbols[open_], word[open_], rank[open_]
                lowest, lengths = lowest[~final], lengths[~final]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # Equal symbols in a row give overlapping pairs; every second one is merged, from the left.
            first = np.r_[True, np.diff(chosen) != 1]
            run_start = chosen[np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))]
            chosen = chosen[(chosen - run_start) % 2 == 0]
            symbols[chosen] = self._merged[rank[chosen]]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            merged = np.cumsum(kept)[chosen] - 1
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            # Only pairs that hold a merged symbol have a new rank.
            stale = np.zeros(len(symbols), bool)
            stale[merged] = stale[np.maximum(merged - 1, 0)] = True
            rank[stale] = _NO_RANK
            changed = np.flatnonzero(stale[:-1] & (word[:-1] == word[1:]))
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return done

    def _words(self, text: str) -> list[str]:
        if UNASSIGNED.search(text):
            return [text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        words = [self._words(s) for s in stretches]
        if len(self._known) > self._limit:
            self._known = {}
        new = list(set().union(*words) - self._known.keys())
        if new:
            self._known.update(zip(new, self.merge([w.encode("utf-8", "surrogatepass") for w in new])))
        return [b"".join(map(self._known.__getitem__, w)) for w in words]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts (None: empty). Added tokens that a text spells out become their ids."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        held = 0

        def flush() -> None:
            nonlocal held
            for (i, _), ids in zip(waiting, self._encode_stretches([s for _, s in waiting])):
                found[i].append(ids)
            waiting.clear()
            held = 0

        for i, text in enumerate(texts):
            for part in self._added_pattern.split(text or "") if self._added_pattern else [text or ""]:
                if part in self._added:
                    flush()
                    found[i].append(self._added[part])
                    continue
                for stretch in _stretches(part):
                    waiting.append((i, stretch))
                    held += len(stretch)
                    if held >= STRETCH:
                        flush()
        flush()
        return [np.frombuffer(b"".join(parts), ID_TYPE) for parts in found]


def _stretches(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > STRETCH and (cut := WORD_END.search(text, start + STRETCH)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> BytePairs:
    """One per worker process, kept between tasks."""
    return BytePairs(path)


@functools.lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row's whole text.

    Null and empty texts have no ids, repeated rows stay as often as they occur,
    null doc_ids stay null, other columns are ignored whatever their names, and
    an empty table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                some = batch.slice(part, 1000)
                ids = encoder.encode(some.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "ids"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(tokenizer_path: str) -> Callable[[Column | str], Column]:
    """A column function from arrays of ids to their text; null arrays give null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = _decoder(tokenizer_path)
        # Python numbers take ten times the space of ids, so one text at a time.
        return pa.array([decoder.decode(i.as_py()) if i.is_valid else None for i in ids], pa.string())

    return decode
