"""Near-duplicate texts by weighted MinHash signatures and a banded join.

Texts are compared as weighted sets of word shingles. Byte-equal texts are one
node from the start, so a text copied a million times is compared once. Nodes
that agree in a whole band of their signature share a bucket. In every bucket
the members are compared with one leader, then what is outside the bucket's
largest class with further leaders from that class, for as long as this connects
many. Members still outside are compared with those others that share one of
their rarest shingles, as every similar text does. Every pair in a bucket is
thereby compared, already connected or proven different, without forming all
pairs of the large groups. Compared means exactly: the weighted Jaccard similarity of the
two whole texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.dart_minhash import band_keys, elements, shingle_hashes, signatures
from trafficlens.llm.tokens import Remembered, plain_word
from trafficlens.llm.workers import shuffles_removed_early

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 22 bands of 6 rows: a pair with similarity 0.8 shares a bucket with probability 0.998.
BANDS, ROWS = 22, 6
# Another round of leaders follows one in which more than this share of pairs was similar. Results do not depend on it.
WORTH_ANOTHER_LEADER = 0.05
PARTNERS_PER_PART = 500


def _word_hash() -> Remembered:
    return Remembered(lambda word: xxhash.xxh3_64_intdigest(plain_word(word).encode("utf-8", "surrogatepass")))


def _signed(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Band keys of every text. Texts without words have none and take no part."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = _word_hash()
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                some = batch.slice(part, 1000)
                texts = some.column("text").to_pylist()
                owner, shingle = shingle_hashes(texts, word_hash, SHINGLE_WORDS)
                keys = band_keys(signatures(owner, shingle, len(texts), bands * rows), rows).view(np.int64)
                has_words = np.bincount(owner, minlength=len(texts)) > 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(has_words * bands)]), pa.int32()), pa.array(keys[has_words].ravel())
                )
                yield pa.RecordBatch.from_arrays([*some.columns[:3], lists], names=["row", "doc_id", "text_key", "bands"])

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.md5("text").alias("text_key"), "text"
    ).mapInArrow(sign, "row long, doc_id long, text_key string, bands array<long>")


def _stored_texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The whole text of each wanted node, written once for all comparisons."""
    needed = wanted.join(nodes.select("node", "rep_id", "text_key"), "node")
    hashed = docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("key"), "text")
    same = F.col("key").eqNullSafe(F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("rep_id"))
    path = new_output_dir(docs.sparkSession, "texts")
    hashed.join(needed, same).select("node", "text").dropDuplicates(["node"]).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of nodes whose whole texts have at least this weighted Jaccard similarity.

    Partners of the same ``a`` travel together behind its text, in parts of
    bounded size, so that text is sent and split once per part.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS_PER_PART).alias("parts"))
    partners = pairs.select("a", "b").join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b", F.col("b").alias("node"))
    firsts = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("b"), F.col("a").alias("node"))
    # A null b sorts first.
    rows = partners.union(firsts).join(texts, "node").select("a", "part", "b", "text").repartition("a", "part").sortWithinPartitions("a", "part", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash, own = _word_hash(), np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            for b, text in zip(batch.column("b"), batch.column("text")):
                other = np.sort(elements(*shingle_hashes([text.as_py()], word_hash, SHINGLE_WORDS))[1])
                if not b.is_valid:
                    own = other
                    kept.append(False)
                    continue
                shared = len(np.intersect1d(own, other, assume_unique=True))
                kept.append(shared >= least * (len(own) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return rows.mapInArrow(compare, "a long, b long")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of the links (u, v) either has one v, or is one."""
    roles = F.inline(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("centre")), F.struct(F.col("v").alias("node"), F.col("v").alias("centre"))))
    return links.select(roles).groupBy("node").agg(F.min("centre").alias("low"), F.max("centre").alias("high")).where("low <> high").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each link runs from its larger node u to its smaller node v. Two steps take
    turns until every component is a star around its smallest node: move the lower
    end of each link to that node's own smallest neighbour, then link all smaller
    neighbours of a node to the smallest of them. Both keep components together,
    need a logarithmic number of rounds and make one row of each link.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    while not _are_stars(links):
        lower = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("lowest"))
        links = links.join(lower, "v", "left").select("u", F.coalesce("lowest", "v").alias("v")).checkpoint()
        lowest = links.groupBy("u").agg(F.min("v").alias("lowest"))
        upper = F.when(F.col("v") == F.col("lowest"), F.col("u")).otherwise(F.col("v"))
        links = links.join(lowest, "u").select(upper.alias("u"), F.col("lowest").alias("v")).checkpoint()
    members = F.inline(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("component")), F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))
    return links.select(members).distinct()


def _leader_links(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links that connect every node with all leaders of its buckets that it is similar to, directly or through others.

    Each node is first compared with the leader that it shares most buckets with.
    That connects nearly all copies. Nodes that lead to the same leader in a few
    steps are connected and need no further comparison.
    """
    pairs = members.where("node <> leader").groupBy(F.col("leader").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("shared")).checkpoint()
    first = pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b").checkpoint()
    links = _similar(first, texts, least).checkpoint()
    placed = links.select(F.col("b").alias("node"), F.col("a").alias("top"))
    for _ in range(2):
        above = placed.select(F.col("node").alias("top"), F.col("top").alias("higher"))
        placed = placed.join(above, "top", "left").select("node", F.coalesce("higher", "top").alias("top")).checkpoint()
    rest = pairs.join(first, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = rest.join(placed.select(F.col("node").alias(side), F.col("top").alias(f"top_{side}")), side, "left")
    apart = F.coalesce("top_a", "a") != F.coalesce("top_b", "b")
    return links.union(_similar(rest.where(apart).select("a", "b").checkpoint(), texts, least)).checkpoint()


def _largest_components(placed: DataFrame, turn: int = 0) -> DataFrame:
    """Buckets with several components: the largest one, and a member of it that differs from turn to turn."""
    pick = F.min_by("node", F.struct(F.xxhash64("bucket", "node", F.lit(turn)), "node"))
    return (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), pick.alias("pick"))
        .groupBy("bucket").agg(F.max_by(F.struct("component", "pick"), F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1").select("bucket", F.col("largest.component").alias("largest"), F.col("largest.pick").alias("pick"))
    )


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _further_leader_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """In each bucket: one member of the largest component, paired with every member outside it."""
    return placed.join(_largest_components(placed, turn), "bucket").where("component <> largest").select(*_ordered("node", "pick")).distinct()


def _ranked_elements(texts: DataFrame) -> DataFrame:
    """Every text's weighted shingles from the rarest to the most frequent: node, size, element, place (from 0), uses."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = _word_hash()
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                some = batch.slice(part, 200)
                owner, element = elements(*shingle_hashes(some.column("text").to_pylist(), word_hash, SHINGLE_WORDS))
                node, size = some.column("node").to_numpy()[owner], np.bincount(owner)[owner]
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(size), pa.array(element.view(np.int64))], names=["node", "size", "element"])

    found = texts.mapInArrow(split, "node long, size long, element long").checkpoint()
    uses = found.groupBy("element").agg(F.count("*").alias("uses"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("uses", "element")) - 1
    return found.join(uses, "element").withColumn("place", place)


def _pairs_still_apart(placed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs that may be similar, of members outside their bucket's largest component and members of other components.

    Similar texts share most of their elements, so they share one of their
    rarest. If the rarest shared one has place p in a text of n elements, at most
    n - p are shared, which bounds how long the other text can be. Texts with
    many elements of their own thus meet no others, however full their bucket is.
    """
    standing = placed.join(_largest_components(placed), "bucket").groupBy("node").agg(
        F.first("component").alias("component"), F.max(F.col("component") != F.col("largest")).alias("outside")
    ).checkpoint()
    shared = F.col("size") - F.col("place")
    ranked = _ranked_elements(texts.join(standing.select("node"), "node")).where((F.col("uses") > 1) & (shared >= least * F.col("size") - 1e-6))
    ranked = ranked.select("node", "element", "size", shared.alias("shared")).join(standing, "node").checkpoint()

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(1.02)))

    shortest = F.col("size") * least * (1 - 1e-9)
    longest = F.least(F.col("shared") * (1 + least) / least - F.col("size"), F.col("size") / least) * (1 + 1e-9)
    outside = ranked.where("outside").where(longest >= shortest).select(
        "element", F.explode(F.sequence(size_class(shortest), size_class(longest))).alias("class"),
        F.col("node").alias("x"), F.col("component").alias("own"), F.col("size").alias("own_size"),
    )
    enough = F.col("shared") >= least / (1 + least) * (F.col("size") + F.col("own_size")) - 1e-6
    others = ranked.withColumn("class", size_class(F.col("size")))
    return outside.join(others, ["element", "class"]).where(enough & (F.col("component") != F.col("own"))).select(*_ordered("x", "node")).distinct()


def _components(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(node, component) of nodes that are similar to others in a bucket of theirs, directly or through others."""

    def placed() -> DataFrame:
        # The first leader has been compared with everyone.
        others = members.where("size > 2 AND node <> leader").join(components, "node", "left")
        return others.select("bucket", "node", F.coalesce("component", "node").alias("component")).checkpoint()

    def joined(found: DataFrame) -> DataFrame:
        return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)).checkpoint()

    components = connected_components(_leader_links(members, texts, least)).checkpoint()
    apart, turn = placed(), 0
    while True:
        pairs = _further_leader_pairs(apart, turn).checkpoint()
        found = _similar(pairs, texts, least).checkpoint()
        compared, similar = pairs.count(), found.count()
        if similar:
            components = joined(found)
            apart, turn = placed(), turn + 1
        if similar <= compared * WORTH_ANOTHER_LEADER:
            break
    rest = _pairs_still_apart(apart, texts, least).checkpoint()
    return components if rest.isEmpty() else joined(_similar(rest, texts, least))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id and class_id, the smallest doc_id among its near duplicates.

    Classes are the connected components of links between texts whose weighted
    Jaccard similarity over five-word shingles is at least ``similarity``. Case and
    punctuation at word edges do not count. Texts of fewer than five words are one
    shingle. Null, empty and wordless texts are near duplicates of nothing.
    Repeated rows are copies of each other; null doc_ids stay null and name no
    class unless all of its ids are null; other columns are ignored.
    """
    with shuffles_removed_early(docs.sparkSession):
        return _classes(docs, similarity, bands, rows)


def _classes(docs: DataFrame, similarity: float, bands: int, rows: int) -> DataFrame:
    spark = docs.sparkSession
    path = new_output_dir(spark, "signatures")
    _signed(docs, bands, rows).write.parquet(path)
    signed = spark.read.parquet(path)

    worded = signed.where(F.size("bands") > 0)
    nodes = worded.groupBy("text_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("rep_id")).checkpoint()
    keyed = worded.select(F.col("row").alias("node"), F.explode("bands").alias("bucket")).join(nodes.select("node"), "node")
    shared = keyed.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = keyed.join(shared, "bucket").checkpoint()

    texts = _stored_texts(members.select("node").distinct(), nodes, docs)
    components = _components(members, texts, similarity)

    placed = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("rep_id").alias("class_id"))
    classes = placed.join(named, "component").select("text_key", "class_id")
    return worded.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id").union(
        signed.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns included, that name their class. Rows sharing a doc_id stay or go together."""
    dropped = near_duplicate_classes(docs, **options).where("doc_id <> class_id").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
