"""One query per operator over the tables of a folder, with production parameters.

Each takes the session and a folder holding ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, covers the whole
table and returns a DataFrame. Tokenizer files come from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm import archive, byte_pairs, decontamination, hard_negatives, merkle, near_duplicates, packing, pii, quality, repeated_passages, secrets, token_files, toxicity
from trafficlens.llm.tokens import vocabulary_path
from trafficlens.llm.workers import share_code

END_OF_EXAMPLE = 1
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def random_string_rule() -> secrets.TokenEfficiency:
    return secrets.TokenEfficiency(vocabulary_path(name="byte_bpe_50k.tiktoken"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers in every document: those of known form, and those found by their context."""
    return pii.find_identifiers(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 2048 tokens."""
    return packing.pack_sequences(_table(spark, sf_dir, "documents"), vocabulary_path(), end_id=END_OF_EXAMPLE).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or paraphrased."""
    return decontamination.find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, sf_dir, "documents"))


def near_duplicates_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def coded_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, then read every document's ids back."""
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, vocabulary_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, from weights fitted on labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit(docs, _table(spark, sf_dir, "labels")))


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive, then look every page's URL up in its capture index."""
    pages, path = _table(spark, sf_dir, "pages"), new_output_dir(spark, "archive")
    archive.write_archive(pages, path)
    return archive.find_captures(spark, path, pages).drop("payload")


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: known forms, and random strings."""
    return secrets.scan_secrets(_table(spark, sf_dir, "documents"), random_string_rule())


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, without passages of 35 words or more that occur elsewhere too."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again; digests of the ids and of the text."""
    path = vocabulary_path(name="byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_table(spark, sf_dir, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(path)("ids"), 256).alias("decoded_sha256"),
    )


def tampered_rows_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the corpus's hash trees by language, then check a copy in which some rows' lengths were changed."""
    docs, path = _table(spark, sf_dir, "documents"), new_output_dir(spark, "manifest")
    fields = ["source", "lang", "n_chars", "text"]
    key = F.col("doc_id").alias("key")
    merkle.write_manifest(docs.select(F.col("lang").alias("tree"), key, merkle.leaf_hash(["doc_id", *fields]).alias("digest")), path)
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copy = docs.withColumn("n_chars", F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    checked = merkle.verify(copy.select(key, merkle.leaf_hash(["doc_id", *fields]).alias("digest")), merkle.read_proofs(spark, path))
    return checked.select(
        F.col("key").cast("long").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_hash("steps").alias("proof_sha256"), "folded_root", "verified"
    )


def hard_negatives_of_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, among all vectors. A seventh of the labels is off by one, like noisy ones."""
    off = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = _table(spark, sf_dir, "embeddings").where(finite).select(
        "vec_id", off.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")
    )
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
