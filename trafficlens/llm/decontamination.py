"""Finding benchmark passages, exact or paraphrased, in a corpus by latent semantic retrieval.

Benchmark items and the windows of every text are TF-IDF vectors over the
items' words. A randomised decomposition, summed over the whole corpus in one
pass, gives a latent space in which each window is compared with each item by
cosine. A word counts once per window, so one that is repeated, such as a table's
separator, does not hide the others. Unchanged copies are looked up by their
rarest word as well, whatever surrounds them. Both give candidates only: the
item's words must also appear in the same order (longest common subsequence),
its closing words, which hold the answer, among them.

Items are a stated query set. They are taken in blocks, so what tasks hold is
bounded by a block's vocabulary, however many items or texts there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.tokens import EDGE_MARKS

MATCHES_SCHEMA = "doc_id long, item_id long, first_word long, last_word long, overlap double"
_SEGMENT = 32  # words; a window is two neighbouring segments
_STRETCH = 4096  # segments handled at once
_ID = np.dtype("<i4")


@dataclass(frozen=True)
class Rules:
    """When a passage counts as a benchmark item."""

    cosine: float = 0.4
    overlap: float = 0.6  # of the item's words, in order
    answer_overlap: float = 0.5  # of its closing words
    answer_share: float = 0.25  # how much of an item is closing words
    without_answer: float = 0.85  # overlap that is enough if the closing words are missing


@dataclass(frozen=True)
class _Space:
    """A block of items as word ids, and how these words enter the latent space."""

    items: list[tuple[int, list[int]]]
    weights: np.ndarray  # 0 for words that take no part in retrieval
    basis: np.ndarray | None = None  # word x dimension, scaled by weight

    def pieces(self) -> tuple[np.ndarray, list[list[int]]]:
        """Items cut into stretches no longer than a window, and the item each belongs to."""
        owner, words = [], []
        for i, (_, item) in enumerate(self.items):
            for part in np.array_split(item, max(1, round(len(item) / (1.5 * _SEGMENT)))):
                owner.append(i)
                words.append(part.tolist())
        return np.array(owner, np.int64), words


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of words in each text, and all words in a row: lower case, without punctuation at either end.

    Words of punctuation alone stay. Null and empty texts have one empty word.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = split.flatten()
    bare = pc.utf8_trim(words, EDGE_MARKS)
    return pc.list_value_length(split).to_numpy(), pc.if_else(pc.equal(bare, ""), words, bare)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def _encoded(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Every text as the vocabulary ids of its words (-1: not in it), stored, so that later passes read no text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for some in _slices(batches):
            lengths, words = plain_words(some.column(1))
            ids = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().astype(_ID)
            texts = [part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(texts, pa.binary())], names=["doc_id", "words"])

    path = new_output_dir(docs.sparkSession, "benchmark-words")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, words binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Texts:
    """Several encoded texts in a row, cut into segments.

    Each text ends with an empty segment, so no window of two neighbouring
    segments with words joins two texts.
    """

    def __init__(self, words: pa.Array):
        raw = words.to_pylist()
        self.ids = np.frombuffer(b"".join(raw), _ID)
        lengths = np.array([len(r) // _ID.itemsize for r in raw], np.int64)
        self.start = np.concatenate([[0], np.cumsum(lengths)])
        self.first_segment = np.concatenate([[0], np.cumsum(-(-lengths // _SEGMENT) + 1)])
        position = np.arange(len(self.ids)) - np.repeat(self.start[:-1], lengths)
        self.segment = np.repeat(self.first_segment[:-1], lengths) + position // _SEGMENT

    def stretches(self, weights: np.ndarray, overlap: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First segment, ids and segments (from 0) of the weighing words, for a bounded number of segments at a time.

        Each word comes once per segment; ids ascend within a segment.
        """
        at = np.flatnonzero((self.ids >= 0) & (weights[self.ids] > 0))
        ids, segment = self.ids[at], self.segment[at]
        for first in range(0, int(self.first_segment[-1]), _STRETCH):
            low, high = np.searchsorted(segment, [first, first + _STRETCH + overlap])
            if low < high:
                once = np.unique((segment[low:high] - first) * len(weights) + ids[low:high])
                yield first, once % len(weights), once // len(weights)


def _segment_counts(texts: DataFrame, size: int) -> np.ndarray:
    """Segments of the corpus that hold each of ``size`` words; the last entry counts all segments."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for some in _slices(batches):
            part = _Texts(some.column(0))
            known = part.ids >= 0
            total[:-1] += np.bincount(np.unique(part.segment[known] * size + part.ids[known]) % size, minlength=size)
            total[-1] += part.first_segment[-1] - some.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1, np.int64)
    counts[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return counts


def _sums(values: np.ndarray, picked: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups, and for each the sum of its ``picked`` rows of ``values``; ``group`` ascends and is not empty.

    Adds the first rows of all groups, then the second ones and so on. With the
    longest groups in front, every step works on a leading part of the sums.
    """
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    longer = -np.diff(heads, append=len(group))
    order = np.argsort(longer, kind="stable")
    heads, longer = heads[order], longer[order]
    sums = values[picked[heads]]
    for i in range(1, -longer[0]):
        n = np.searchsorted(longer, -i)
        sums[:n] += values[picked[heads[:n] + i]]
    return group[heads], sums


def _segment_sums(values: np.ndarray, ids: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Per segment the sum of its words' rows of ``values``, and one empty segment at the end."""
    out = np.zeros((segment[-1] + 2, values.shape[1]), values.dtype)
    groups, sums = _sums(values, ids, segment)
    out[groups] = sums
    return out


def _window_sums(values: np.ndarray, ids: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Per window of two neighbouring segments the sum of its distinct words' rows of ``values``; words come once per segment."""
    sums = _segment_sums(values, ids, segment)
    windows = sums[:-1] + sums[1:]
    word = segment * len(values) + ids
    following = np.minimum(np.searchsorted(word, word + len(values)), len(word) - 1)
    both = np.flatnonzero(word[following] == word + len(values))
    if len(both):
        groups, twice = _sums(values, ids[both], segment[both])
        windows[groups] -= twice
    return windows


def _sketch(texts: DataFrame, space: _Space, probe: np.ndarray) -> tuple[np.ndarray, float]:
    """A'A times ``probe`` and the trace of A'A, for A the TF-IDF rows of all segments of the corpus.

    Each task sums its own segments; the partial sums are added by stretches of
    words in several tasks.
    """
    width, stretch = probe.shape[1], 512
    scaled = (probe * space.weights[:, None]).astype(np.float32)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(space.weights), width + 1))
        for some in _slices(batches):
            for _, ids, segment in _Texts(some.column(0)).stretches(space.weights):
                order = np.argsort(ids, kind="stable")
                words, sums = _sums(_segment_sums(scaled, ids, segment), segment[order], ids[order])
                total[words, :width] += sums
                total[:, width] += np.bincount(ids, minlength=len(total))
        total[:, :width] *= space.weights[:, None]
        total[:, width] *= space.weights**2
        starts = range(0, len(total), stretch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int64()), pa.array([total[s : s + stretch].astype("<f4").tobytes() for s in starts], pa.binary())],
            names=["first", "sums"],
        )

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in tables:
            for sums in batch.column("sums").to_pylist():
                total = total + np.frombuffer(sums, "<f4").astype(float)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.astype("<f4").tobytes()])], names=["first", "sums"])

    added = texts.mapInArrow(partial, "first long, sums binary").groupBy("first").applyInArrow(add, "first long, sums binary")
    out = np.zeros((len(space.weights), width + 1))
    for row in added.toLocalIterator():
        sums = np.frombuffer(row["sums"], "<f4").reshape(-1, width + 1)
        out[row["first"] : row["first"] + len(sums)] = sums
    return out[:, :width], float(out[:, width].sum())


def _latent_space(texts: DataFrame, space: _Space, dimensions: int, spare: int = 32, seed: int = 7) -> _Space:
    """Leading directions of the corpus's and the items' TF-IDF rows, both with the same total weight.

    One pass over the corpus multiplies its Gram matrix with a random probe; the
    directions follow from that product alone.
    """
    width = min(dimensions + spare, len(space.weights))
    probe = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(space.weights), width)))[0]
    product, trace = _sketch(texts, space, probe)
    _, pieces = space.pieces()
    rows = np.zeros((len(pieces), len(space.weights)), np.float32)
    for row, words in zip(rows, pieces):
        row[words] = space.weights[words]
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    product = product * (len(rows) / max(trace, 1e-9)) + rows.T @ (rows @ probe)
    shift = 1e-6 * np.linalg.norm(product) + 1e-12
    product += shift * probe
    inner = probe.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    half = product @ (vectors / np.sqrt(np.maximum(values, shift * 1e-3)))
    basis = np.linalg.svd(half, full_matrices=False)[0][:, :dimensions]
    return replace(space, basis=(basis * space.weights[:, None]).astype(np.float32))


def common_subsequence(words: list[Hashable], masks: dict[Hashable, int], length: int) -> tuple[int, int]:
    """Longest common subsequence with an item, as the item's matched positions (bits) and their number.

    ``masks`` has a bit for every position of a word in the item. One step of
    integer arithmetic per word handles all positions at once.
    """
    row, full = 0, (1 << length) - 1
    for word in words:
        match = masks.get(word)
        if match:
            either = row | match
            row = either & ~(either - ((row << 1) | 1)) & full
    return row, row.bit_count()


class _Copies:
    """Finds unchanged copies of items, by the rarest word of each."""

    def __init__(self, space: _Space):
        self._items = [np.array(item) for _, item in space.items]
        # Rarest words first, so that few places are left after the first comparisons.
        self._order = [np.argsort(-space.weights[item], kind="stable") for item in self._items]
        self._rarest = np.array([item[order[0]] for item, order in zip(self._items, self._order)])
        self._is_rarest = np.zeros(len(space.weights), bool)
        self._is_rarest[self._rarest] = True

    def find(self, part: _Texts) -> Iterator[tuple[int, int, int]]:
        """Text, position of a segment's first word, and item, for the first copy of each item that starts in that segment."""
        places = np.flatnonzero((part.ids >= 0) & self._is_rarest[part.ids])
        places = places[np.argsort(part.ids[places], kind="stable")]
        low, high = (np.searchsorted(part.ids[places], self._rarest, side) for side in ("left", "right"))
        for i in np.flatnonzero(low < high).tolist():
            item, order = self._items[i], self._order[i]
            start = places[low[i] : high[i]] - order[0]
            start = start[(start >= 0) & (start + len(item) <= len(part.ids))]
            for offset in order[1:]:
                if not len(start):
                    break
                start = start[part.ids[start + offset] == item[offset]]
            text = np.searchsorted(part.start, start, "right") - 1
            inside = start + len(item) <= part.start[text + 1]
            text, first = np.unique(text[inside], return_index=True)
            begin = (start[inside][first] - part.start[text]) // _SEGMENT * _SEGMENT
            yield from zip(text.tolist(), begin.tolist(), itertools.repeat(i))


class _Check:
    """Whether a region of a text holds an item: its words in order, its closing words among them."""

    def __init__(self, item: list[int], rules: Rules):
        self._rules = rules
        self._words = set(item)
        self._parts = []
        for part in (item, item[-max(1, round(len(item) * rules.answer_share)) :]):
            masks: dict[int, int] = {}
            for i, word in enumerate(part):
                masks[word] = masks.get(word, 0) | 1 << i
            self._parts.append((masks, len(part)))

    def overlap(self, words: list[int]) -> float | None:
        """Share of the item found in order, if it and the closing words suffice."""

        def share(masks: dict[int, int], length: int) -> float:
            return common_subsequence(words, masks, length)[1] / length

        whole, closing = self._parts
        # Words that the region lacks cannot be found in order.
        if (whole[1] - len(self._words.difference(words))) / whole[1] < self._rules.overlap:
            return None
        found = share(*whole)
        if found < self._rules.overlap:
            return None
        return found if found >= self._rules.without_answer or share(*closing) >= self._rules.answer_overlap else None


def _search(texts: DataFrame, space: _Space, rules: Rules) -> DataFrame:
    owner, pieces = space.pieces()
    targets = np.stack([space.basis[np.unique(words)].sum(0) for words in pieces])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)

    def near_windows(part: _Texts) -> Iterator[tuple[int, int, int]]:
        """Text, position of its first word, and item of every window close to a piece of an item."""
        for first, ids, segment in part.stretches(space.weights, overlap=1):
            # The last segment of a stretch opens the next one.
            windows = _window_sums(space.basis, ids, segment)[:_STRETCH]
            length = np.linalg.norm(windows, axis=1)
            filled = np.flatnonzero(length > 0)
            window, piece = np.nonzero(windows[filled] @ targets.T >= rules.cosine * length[filled, None])
            at = first + filled[window]
            text = np.searchsorted(part.first_segment, at, "right") - 1
            inside = at + 1 < part.first_segment[text + 1]
            begin = (at - part.first_segment[text]) * _SEGMENT
            yield from zip(text[inside].tolist(), begin[inside].tolist(), owner[piece[inside]].tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checks, copies = [_Check(item, rules) for _, item in space.items], _Copies(space)
        for some in _slices(batches):
            part, doc_ids = _Texts(some.column(1)), some.column(0).to_pylist()
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for text, begin, i in itertools.chain(near_windows(part), copies.find(part)):
                margin, start = len(space.items[i][1]), part.start[text]
                first, last = max(0, begin - margin), int(min(part.start[text + 1] - start, begin + 2 * _SEGMENT + margin))
                words = part.ids[start + first : start + last]
                found = checks[i].overlap(words[words >= 0].tolist())
                if found and found > best.get((text, i), (0.0,))[0]:
                    best[text, i] = found, first, last - 1
            rows = [(doc_ids[text], space.items[i][0], first, last, found) for (text, i), (found, first, last) in best.items()]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "first_word", "last_word", "overlap"]
            )

    return texts.mapInArrow(search, MATCHES_SCHEMA)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules(), dimensions: int = 128, block_items: int = 1000, common: float = 0.02
) -> DataFrame:
    """Rows (doc_id, item_id, first_word, last_word, overlap): every text that holds a benchmark item, with the best region.

    Words that more than ``common`` of the corpus's segments hold say little and
    are left out of retrieval, except the eight rarest of each item. All words
    count in the check that follows.

    Null and empty texts and items match nothing; repeated documents and items
    match as often as they occur; null ids stay null; other columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES_SCHEMA)
    rows = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while block := list(itertools.islice(rows, block_items)):
        lengths, words = plain_words(pa.array([row["text"] for row in block], pa.string()))
        of_item = np.split(np.array(words.to_pylist(), object), np.cumsum(lengths)[:-1])
        items = [(row["item_id"], item.tolist()) for row, item in zip(block, of_item) if any(item)]
        if items:
            found = found.union(_find(docs, items, rules, dimensions, common))
    return found


def _find(docs: DataFrame, items: list[tuple[int, list[str]]], rules: Rules, dimensions: int, common: float) -> DataFrame:
    vocabulary = sorted({word for _, item in items for word in item})
    id_of = {word: i for i, word in enumerate(vocabulary)}
    encoded_items = [(item_id, [id_of[word] for word in item]) for item_id, item in items]
    encoded = _encoded(docs, vocabulary)
    texts = encoded.select("words")
    counts = _segment_counts(texts, len(vocabulary))
    rarity = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    used = counts[:-1] <= common * counts[-1]
    for _, item in encoded_items:
        ids = np.unique(item)
        used[ids[np.argsort(-rarity[ids], kind="stable")[:8]]] = True
    space = _latent_space(texts, _Space(encoded_items, np.where(used, rarity, 0.0)), dimensions)
    return _search(encoded, space, rules)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns included, without those whose doc_id holds a benchmark item."""
    hit = find_benchmark_passages(docs, benchmark, **options).select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit"]), "left_anti")
