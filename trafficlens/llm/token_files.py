"""Token ids of a corpus as entropy-coded files in document order.

A token file set is a folder with two Parquet tables. ``code`` holds the code
length of every token id; the canonical code follows from it. ``blocks`` holds
independent blocks: consecutive documents coded as one bit string, with the bit
offset of every stretch of ids, so that a block is decoded without its
neighbours and its stretches side by side. Parts, and blocks within a part,
ascend with doc_id; a block's first_token counts from the start of its part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.huffman import Block, Codec, code_lengths
from trafficlens.llm.tokens import ID_TYPE, word_tokenizer

BLOCKS_SCHEMA = (
    "part int, block int, first_token long, tokens long, doc_ids binary, doc_sizes binary, checkpoints binary, sizes binary, payload binary"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
MAX_BITS = 18
STRIDE = 512
BLOCK_TOKENS = 500_000
_NO_ID = np.iinfo(np.int64).min


def _tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        width = np.dtype("<u2") if max(tokenizer.size - 1, end_id) < 1 << 16 else ID_TYPE
        for batch in batches:
            ids = [np.frombuffer(tokenizer.encode(t) + end, ID_TYPE) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array([width.itemsize] * len(ids), pa.int32()),
                 pa.array([i.astype(width).tobytes() for i in ids], pa.binary())],
                names=["doc_id", "n_tokens", "width", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, width int, ids binary")


def _id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs; every task sums its own ids first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for width, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = np.bincount(np.frombuffer(ids, f"<u{width}"))
                if len(seen) > len(total):
                    total = np.pad(total, (0, len(seen) - len(total)))
                total[: len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    return tokens.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenise every whole text, append ``end_id`` and write the file set to ``path``.

    Null and empty texts become their end id alone. Repeated rows are stored as
    often as they occur, null doc_ids come first, other columns are ignored and
    an empty table gives an empty file set. ``path`` must not exist.

    The corpus is tokenised once, into a table in the shared folder. Only what
    is bounded by the vocabulary or the number of parts reaches the driver.
    """
    spark = docs.sparkSession
    staged = new_output_dir(spark, "tokens")
    _tokenised(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)

    counted = _id_counts(tokens).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row.id] = row.n
    lengths = code_lengths(counts, MAX_BITS)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    codec = Codec(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, block, start = [], TaskContext.get().partitionId(), 0, 0

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(ids) for _, ids in waiting], np.int64)
            coded = codec.encode(np.concatenate([ids for _, ids in waiting]), sizes, STRIDE)
            doc_ids = np.array([_NO_ID if d is None else d for d, _ in waiting], "<i8")
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "first_token": start, "tokens": int(sizes.sum()), "doc_ids": doc_ids.tobytes(),
                  "doc_sizes": sizes.astype("<i8").tobytes(), "checkpoints": coded.checkpoints.astype("<u8").tobytes(),
                  "sizes": coded.sizes.astype("<u2").tobytes(), "payload": coded.payload}],
                schema=_BLOCKS_ARROW,
            )

        held = 0
        for batch in batches:
            for doc_id, width, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and held >= block_tokens:
                    yield flush()
                    start, block, waiting, held = start + held, block + 1, [], 0
                waiting.append((doc_id, np.frombuffer(ids, f"<u{width}")))
                held += len(waiting[-1][1])
        if waiting:
            yield flush()

    in_order = F.asc_nulls_first("doc_id")
    (
        tokens.select("doc_id", "width", "ids")
        .repartitionByRange(in_order)
        .sortWithinPartitions(in_order)
        .mapInArrow(encode, BLOCKS_SCHEMA)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


_BLOCKS_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64())]
    + [(c, pa.binary()) for c in ("doc_ids", "doc_sizes", "checkpoints", "sizes", "payload")]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before it), n_tokens and its ids."""
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r.id for r in code), default=0) + 1, np.uint8)
    for row in code:
        lengths[row.id] = row.bits
    codec = Codec(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    first, running = {}, 0  # tokens before each part; one entry per written part
    for row in blocks.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect():
        first[row.part] = running
        running += row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = codec.decode(
                    Block(row["payload"], np.frombuffer(row["checkpoints"], "<u8"), np.frombuffer(row["sizes"], "<u2").astype(np.int64))
                )
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                ends = np.cumsum(sizes)
                raw, width = ids.astype(ID_TYPE).tobytes(), ID_TYPE.itemsize
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID), pa.array(first[row["part"]] + row["first_token"] + ends - sizes, pa.int64()),
                     pa.array(sizes, pa.int64()),
                     pa.array([raw[(e - n) * width : e * width] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.drop("block", "tokens").mapInArrow(decode, DOCUMENTS_SCHEMA)
