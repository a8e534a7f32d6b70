"""Removing passages that occur more than once, anywhere in the corpus.

A window is a fixed number of consecutive words. To count windows exactly
without sending each one over the network, neighbouring windows are kept
together: all windows whose smallest hash of a few neighbouring words (the
minimiser) is the same travel as one string to that minimiser's bucket. Equal
windows have equal minimisers, so they meet there, and sorting a bucket's windows
puts equal ones side by side.

A first pass counts the minimisers. Windows whose minimiser occurs once in the
corpus are unique and stay at home. A minimiser so frequent that its bucket
would outgrow a task sends its windows one by one, each to a bucket named by the
window's own hash. Equal strings of one task are settled before they leave it,
so a passage that a third of all texts share arrives once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.dart_minhash import rolling_hashes
from trafficlens.llm.tokens import Remembered

WINDOW = 35
ANCHOR_WORDS = 8
# Every task holds two bit tables, of the repeated and of the frequent minimisers, with this many bits
# for each repeated one, up to 64 MB a table. Minimisers that share a bit only make more windows
# travel, or travel one by one; no repeated one is missed.
BITS_EACH, LEAST_BITS, MOST_BITS = 32, 1 << 20, 1 << 29
# A minimiser is frequent above this number of runs, which bounds what a task sorts at once.
FREQUENT_RUNS = 10_000

_RUN_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("words", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.string()), ("first", pa.int32()), ("windows", pa.int32())]
)
_RUN_SQL = "bucket long, words binary, doc_id long, text_key string, first int, windows int"
_REPEAT_SQL = "doc_id long, text_key string, first int, windows int"
_REPEAT_SCHEMA = pa.schema(list(_RUN_SCHEMA)[2:])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling the stretch it covers."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Runs:
    """Cuts texts into runs of neighbouring windows with the same minimiser."""

    def __init__(self, window: int):
        self.window, self.anchor = window, min(ANCHOR_WORDS, window)
        self.hash = Remembered(xxhash.xxh3_64_intdigest)

    def _minimisers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every anchor, and the lowest one in each window."""
        if len(words) < self.window:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        anchors = rolling_hashes(self.hash.all(words, np.uint64), self.anchor)
        return anchors, _lowest(anchors, self.window - self.anchor + 1)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """First window and minimiser of each run."""
        _, lowest = self._minimisers(words)
        first = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]) != 0)
        return first, lowest[first].view(np.int64)

    def anchors(self, words: list[bytes]) -> np.ndarray:
        """Hash of every place that is the minimiser of a window; equal windows have theirs at different places."""
        anchors, lowest = self._minimisers(words)
        width = self.window - self.anchor + 1
        # An anchor is one if it equals the largest minimiser of the windows around it.
        edge = np.zeros(width - 1 if len(lowest) else 0, np.uint64)
        around = ~_lowest(~np.concatenate([edge, lowest, edge]), width) if len(lowest) else lowest
        return anchors[anchors == around].view(np.int64)


def _minimiser_counts(texts: DataFrame, window: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs(window)
        for batch in batches:
            found = [runs.anchors((t or b"").split()) for t in batch.column(0).to_pylist()]
            values, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _bit_table(minimisers: DataFrame, bits: int) -> np.ndarray:
    """The set of ``minimisers`` as a table of ``bits`` bits, a power of two, formed by Spark in words of 32."""
    word = F.shiftright(F.pmod("bucket", F.lit(bits)), 5).cast("int").alias("at")
    packed = minimisers.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1, cast(pmod(bucket, 32) as int))")).alias("bits")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[packed.column("at").to_numpy()] = packed.column("bits").to_numpy().view(np.uint32)
    return table


def _in_table(table: np.ndarray, minimisers: np.ndarray) -> np.ndarray:
    at = minimisers & (len(table) * 32 - 1)
    return (table[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _repeated_minimisers(counts: DataFrame, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the minimisers that occur more than once, and of the frequent ones."""
    counts.where("n > 1").write.parquet(path)
    repeated = counts.sparkSession.read.parquet(path)
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_EACH * repeated.count()).bit_length()))
    return _bit_table(repeated, bits), _bit_table(repeated.where(F.col("n") > FREQUENT_RUNS), bits)


def _travelling_runs(docs: DataFrame, window: int, repeated: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Runs that may hold repeated windows, packed as words, and repeats already certain (without words).

    A string that one batch holds twice is certain to repeat: all its places are
    reported and a single copy without a place travels on, to reveal other
    batches' copies.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs(window)
        for batch in batches:
            doc_ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            places: dict[bytes, tuple[int, list[tuple[int, int, int]]]] = {}
            for i, text in enumerate(batch.column(2).to_pylist()):
                words = (text or b"").split()
                first, bucket = runs.of(words)
                if not len(first):
                    continue
                end = np.append(first[1:], len(words) - window + 1)
                may_repeat, often = _in_table(repeated, bucket), _in_table(frequent, bucket)
                for start, stop, own, alone in zip(*(x[may_repeat].tolist() for x in (first, end, bucket, often))):
                    for s, e in ((w, w + 1) for w in range(start, stop)) if alone else ((start, stop),):
                        packed = b" ".join(words[s : e - 1 + window])
                        places.setdefault(packed, (own if not alone else _content_bucket(packed), []))[1].append((i, s, e - s))
            rows: list[tuple] = []
            for packed, (bucket, found) in places.items():
                if len(found) == 1:
                    i, s, n = found[0]
                    rows.append((bucket, packed, doc_ids[i], keys[i], s, n))
                else:
                    rows.append((bucket, packed, None, None, None, None))
                    rows += [(hash((i, s)), None, doc_ids[i], keys[i], s, n) for i, s, n in found]
                if len(rows) >= 20_000:
                    yield _batch(rows, _RUN_SCHEMA)
                    rows = []
            yield _batch(rows, _RUN_SCHEMA)

    return docs.mapInArrow(cut, _RUN_SQL)


def _content_bucket(packed: bytes) -> int:
    return xxhash.xxh3_64_intdigest(packed) - (1 << 63)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repeats_in_buckets(runs: DataFrame, window: int) -> DataFrame:
    """Places of all windows that occur more than once, as runs (doc_id, text_key, first, windows)."""

    def settle(bucket: list[tuple]) -> list[tuple]:
        """Sort the windows of a bucket; equal neighbours are repeats."""
        windows = []
        for r, (packed, _, _, _, n) in enumerate(bucket):
            words = packed.split(b" ")
            if n is None and len(words) == window:
                windows += [(packed, r, 0)] * 2
            else:
                # A copy without a place stands for at least two.
                for s in range(len(words) - window + 1):
                    windows += [(b" ".join(words[s : s + window]), r, s)] * (2 if n is None else 1)
        windows.sort()
        repeated = set()
        for before, after in zip(windows, windows[1:]):
            if before[0] == after[0]:
                repeated.update((before[1:], after[1:]))
        return [(bucket[r][1], bucket[r][2], bucket[r][3] + s, 1) for r, s in sorted(repeated) if bucket[r][4] is not None]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            rows = []
            for own, packed, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if packed is None:
                    rows.append(tuple(place))
                    continue
                if own != bucket:
                    rows += settle(held)
                    bucket, held = own, []
                held.append((packed, *place))
            yield _batch(_joined(rows), _REPEAT_SCHEMA)
        yield _batch(_joined(settle(held)), _REPEAT_SCHEMA)

    return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _REPEAT_SQL)


def _joined(places: list[tuple]) -> list[tuple]:
    """Merge windows that follow each other in the list and in their text."""
    out: list[tuple] = []
    for doc_id, key, first, n in places:
        if out and out[-1][:2] == (doc_id, key) and out[-1][2] + out[-1][3] == first:
            out[-1] = (doc_id, key, out[-1][2], out[-1][3] + n)
        else:
            out.append((doc_id, key, first, n))
    return out


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, and ``kept``, the other words joined by single spaces.

    Every word inside a window of ``window`` words that also starts anywhere else
    in the input, the same text included, is removed from all its places. Words are
    separated by ASCII white space and compared as they are. Null, empty and
    shorter texts lose nothing; repeated rows are repeats of each other; null
    doc_ids stay null; other columns are ignored.
    """
    path = new_output_dir(docs.sparkSession, "passages")
    keyed = docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    repeated, frequent = _repeated_minimisers(_minimiser_counts(keyed.select("text"), window), f"{path}/minimisers")
    places = _repeats_in_buckets(_travelling_runs(keyed, window, repeated, frequent), window)
    by_text = places.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_list(F.struct("first", "windows")).alias("repeats")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words, at, parts = (text or b"").split(), 0, []
                for first, n in sorted((r["first"], r["windows"]) for r in repeats or ()):
                    parts += words[at:first]
                    at = max(at, first + n - 1 + window)
                parts += words[at:]
                totals.append(len(words))
                removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return keyed.join(by_text, same, "left").select("doc_id", "text", "repeats").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
