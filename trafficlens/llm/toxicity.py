"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered: 0 none, 1 toxic, 2 strongly toxic. Labels only say
whether a text is toxic; toxic texts with more than the usual number of words
that are typical of toxic texts are grade 2. One weight vector over the words of
a text is shared by all thresholds: P(grade > k) = sigmoid(weights . words -
threshold_k). The sum of these probabilities is the expected severity.

Weights are fitted on a bounded sample of labelled texts; every text is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tokens import Remembered, plain_word

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)  # letters
SCORES_SCHEMA = "doc_id long, expected_severity double, p_toxic double, toxic boolean"


def _buckets(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and of its beginnings, which inflected and compounded forms share."""
    plain = plain_word(word)
    parts = [plain, *(f"{plain[:n]}-" for n in BEGINNINGS if len(plain) > n)]
    return tuple(zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts)


@dataclass(frozen=True)
class OrdinalModel:
    """Non-zero word weights by hash bucket, and one ascending threshold per grade above 0."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray | float) -> np.ndarray:
        """P(grade > k) for each threshold k along the last axis."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -60, 60)))


def labelled_words(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Label (toxic: 1) and distinct word buckets of at most ``max_rows`` labelled texts, chosen by the hash of their id."""
    graded = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), (F.col("toxic") == 1).cast("int").alias("toxic"))
    chosen = graded.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Remembered(_buckets)
        for batch in batches:
            words = [sorted({b for w in set((t or "").split()) for b in buckets[w]}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.int32()))], names=["toxic", "words"])

    # At most max_rows ids go to the texts, so no text travels to find the labelled ones.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("toxic", "text").mapInArrow(buckets, "toxic int, words array<int>")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, least_docs: int = 5, least_z: float = 4.0, penalty: float = 0.05, steps: int = 400) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled texts, which is also the most the driver holds (as word buckets).

    Words enter the model if they occur in ``least_docs`` of these texts and the
    share of toxic ones there exceeds the overall share by ``least_z`` standard
    errors; this keeps chance words of long texts out. Without labels, or with
    equal ones only, no word has a weight and the thresholds give the grade shares.
    """
    rows = labelled_words(docs, labels, max_rows).toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    lists = rows.column("words").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    row_of = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    bucket = lists.flatten().to_numpy(zero_copy_only=False)

    seen = np.bincount(bucket, minlength=BUCKETS)
    summed = np.bincount(bucket, toxic[row_of], minlength=BUCKETS)
    mean, spread = (toxic.mean(), toxic.std()) if len(toxic) else (0.0, 0.0)
    z = (summed - seen * mean) / np.maximum(spread * np.sqrt(seen), 1e-9)
    used = np.flatnonzero((seen >= least_docs) & (z >= least_z) & (spread > 0))
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    inside = column[bucket] >= 0
    row_of, feature = row_of[inside], column[bucket[inside]]

    typical = np.bincount(row_of, minlength=len(toxic))
    usual = np.median(typical[toxic == 1]) if toxic.any() else 0
    grades, top = toxic * (1 + (typical > usual)), 2

    # Thresholds are the first plus positive gaps, so they stay ordered while all parameters move freely.
    share = np.array([(grades > k).mean() if len(grades) else 0.0 for k in range(top)]).clip(1e-4, 1 - 1e-4)
    start = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    free = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.diff(start) + 1e-6)])
    moment, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1 if len(used) else 1):
        weights, gaps = free[: len(used)], np.exp(free[len(used) + 1 :])
        thresholds = free[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row_of, weights[feature], minlength=len(grades))
        # With edges at both ends, the likelihood of a grade is the difference of neighbouring tails.
        tails = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -60, 60)))
        tails = np.hstack([np.ones((len(grades), 1)), tails, np.zeros((len(grades), 1))])
        slopes = tails * (1 - tails)
        at = np.arange(len(grades))
        likelihood = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-12)
        d_score = -(slopes[at, grades] - slopes[at, grades + 1]) / likelihood
        d_edges = np.zeros((len(grades), top + 2))
        d_edges[at, grades] = slopes[at, grades] / likelihood
        d_edges[at, grades + 1] -= slopes[at, grades + 1] / likelihood
        d_threshold = d_edges[:, 1:-1].sum(0)
        later = np.cumsum(d_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, d_score[row_of], minlength=len(used)) + penalty * weights, later[:1], later[1:] * gaps]) / len(grades)
        moment += 0.1 * (gradient - moment)
        square += 0.01 * (gradient**2 - square)
        free = free - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = free[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(free[len(used) + 1 :]))])
    return OrdinalModel(used, free[: len(used)], thresholds)


def score_severity(docs: DataFrame, model: OrdinalModel, cut: float = 0.5) -> DataFrame:
    """One row per document: expected severity, probability of any toxicity, and whether that reaches ``cut``.

    Null and empty texts have the score of a text without known words. Repeated
    rows give repeated results; null doc_ids stay null; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = dict(zip(model.buckets.tolist(), model.weights.tolist()))
        # Most words weigh nothing; only the others' buckets are summed, each once per text.
        weighing = Remembered(lambda word: tuple(b for b in _buckets(word) if b in weight_of))
        for batch in batches:
            scores = [
                sum(weight_of[b] for b in {b for found in filter(None, map(weighing.__getitem__, (t or "").split())) for b in found}) for t in batch.column(1).to_pylist()
            ]
            above = model.above(np.array(scores, float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(-1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= cut)],
                names=["doc_id", "expected_severity", "p_toxic", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES_SCHEMA)
