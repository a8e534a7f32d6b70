"""Finding personal identifiers: known forms first, then others that stand where known ones stand.

Identifiers of known form seed the search. The words around them become
patterns ("call _ after", "mail: _"). Patterns and the identifier-like strings
they enclose form a graph, stored as a table of distinct edges. In every round
a pattern is trusted by the share of its instances already known to be of one
kind, and instances that trusted patterns enclose become known in turn, so they
support further patterns in the next round, until a round finds nothing new.
Only strings with a digit or an @ are considered, which keeps the graph far
smaller than the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.tokens import Span, clear_of, ordered_spans, sha256_hex

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only start where no digit precedes it, which keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # digit sums of twice each digit, for the Luhn test

_MARK = re.compile(r"[0-9@]")
# From inside a marked word to the end of the run of marked words it starts.
_RUN = re.compile(r"\S*(?: [^\s0-9@]*[0-9@]\S*)*")
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|="


def emails(text: str) -> Iterator[Span]:
    """Each @ with the longest run of address characters before it and a dotted domain behind it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end(), "email"
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def known_identifiers(text: str) -> list[Span]:
    """E-mail and IPv4 addresses, payment card and international phone numbers."""
    spans = list(emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return spans


def marked_strings(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that each hold a digit or an @, without punctuation at either end."""
    free, mark = 0, _MARK.search(text)
    while mark:
        before = text[free : mark.start()]
        start = mark.start() - (len(before.rsplit(None, 1)[-1]) if before and not before[-1].isspace() else 0)
        end = _RUN.match(text, mark.start()).end()
        word = text[start:end]
        left = len(word) - len(word.lstrip(_EDGES))
        yield start + left, start + max(left, len(word.rstrip(_EDGES)))
        free = end
        mark = _MARK.search(text, free)


def contexts(text: str, start: int, end: int, reach: int = 80) -> list[str]:
    """Patterns an occurrence supports: two words before it, and the words on either side."""
    before = [w.strip(_EDGES).lower() or w for w in text[max(0, start - reach) : start].split()[-2:]]
    after = [w.strip(_EDGES).lower() or w for w in text[end : end + reach].split()[:1]]
    return ([" ".join([*before, "_"])] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SEEN = pa.struct([*_SPAN, pa.field("instance", pa.string()), pa.field("patterns", pa.list_(pa.string()))])
_SEEN_SQL = "array<struct<start int, kind int, end int, instance string, patterns array<string>>>"
_SCAN_SCHEMA = f"row long, doc_id long, base_sha256 string, seen {_SEEN_SQL}"


def _scan(docs: DataFrame) -> DataFrame:
    """Per document, its known identifiers (kind: position in KINDS) and other marked strings (kind null) with their contexts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, seen = [], []
            for text in batch.column(2).to_pylist():
                text = text or ""
                known = known_identifiers(text)
                others = clear_of([(*s, "") for s in marked_strings(text)] if known or _MARK.search(text) else [], known)
                digests.append(sha256_hex(",".join(ordered_spans(known, KINDS))))
                seen.append(
                    [
                        {"start": start, "kind": KINDS.index(kind) if kind else None, "end": end, "instance": text[start:end],
                         "patterns": contexts(text, start, end)}
                        for start, end, kind in known + [s for s in others if s[1] - s[0] >= 5]
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.string()), pa.array(seen, pa.list_(_SEEN))],
                names=["row", "doc_id", "base_sha256", "seen"],
            )

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCAN_SCHEMA)


def _trusted_patterns(edges: DataFrame, trust: float) -> DataFrame:
    """Patterns of which a share of ``trust`` of the instances are known to be of one kind.

    One is added to the number of instances, so that few agreeing instances count
    for less than many: a share of 0.8 takes four at least.
    """
    per_kind = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n{k}") for k in range(len(KINDS))]
    counted = edges.groupBy("pattern").agg(F.count("*").alias("n"), *per_kind)
    most = F.greatest(*[F.struct(F.col(f"n{k}").alias("n"), F.lit(k).alias("kind")) for k in range(len(KINDS))])
    return (
        counted.select("pattern", (most["n"] / (F.col("n") + 1)).alias("trust"), most["kind"].alias("found"))
        .where(F.col("trust") >= trust)
    )


def discover(seen: DataFrame, trust: float = 0.8) -> DataFrame:
    """Strings that trusted patterns reveal, each with the patterns that do (instance, pattern, kind), from rows of (instance, kind or null, pattern).

    Equal strings count once per pattern, so copied texts add no support. A string
    in patterns of several kinds takes the kind of the most trusted one.
    """
    edges = seen.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")).checkpoint()
    marked, found = edges, None
    while True:
        new = (
            marked.where("kind IS NULL")
            .join(_trusted_patterns(marked, trust), "pattern")
            .groupBy("instance")
            .agg(F.max_by("found", F.struct("trust", "found")).alias("found"))
            .checkpoint()
        )
        # Every other round marks at least one more string, so this ends.
        if new.isEmpty():
            break
        found = new if found is None else found.union(new).checkpoint()
        marked = edges.join(found, "instance", "left").select("pattern", "instance", F.coalesce("kind", "found").alias("kind"))
    kinds = (new if found is None else found).select("instance", F.col("found").alias("kind"))
    revealed = edges.where("kind IS NULL").select("pattern", "instance").join(kinds, "instance")
    return revealed.join(_trusted_patterns(marked, trust), "pattern").where("kind = found").select("instance", "pattern", "kind")


def find_identifiers(docs: DataFrame, trust: float = 0.8) -> DataFrame:
    """One row per document: doc_id, identifiers of known form by kind, their digest, and all spans found.

    ``spans`` lists ``kind:start:end`` of known and discovered identifiers by
    start, then kind; positions are code points, ends exclusive. ``n_found``
    counts the discovered ones: strings of five characters or more with a digit or
    an @, where they stand in a trusted pattern. The same string elsewhere is left
    alone, as a date in a letter's address line is still a date. Patterns take
    their words from the 80 characters on either side. Null and empty texts have no spans; repeated rows
    give repeated results, null doc_ids stay null, other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "identifiers")
    _scan(docs).write.parquet(path)
    scanned = spark.read.parquet(path)

    each = scanned.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    found = discover(each.select("instance", "kind", F.explode("patterns").alias("pattern")), trust)
    extra = (
        each.where("kind IS NULL").select("row", "start", "end", "instance", F.explode("patterns").alias("pattern"))
        .join(found, ["instance", "pattern"])
        .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("extra"))
    )
    known = F.transform(F.filter("seen", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    names = F.array(*map(F.lit, KINDS))
    kinds = F.transform("known", lambda s: s["kind"])
    written = F.transform(
        F.array_sort(F.concat("known", "extra")), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    )
    no_spans = F.array().cast("array<struct<start int, kind int, end int>>")
    return (
        scanned.withColumn("known", known).join(extra, "row", "left").withColumn("extra", F.coalesce("extra", no_spans))
        .select(
            "doc_id",
            *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
            F.size("extra").cast("long").alias("n_found"),
            "base_sha256",
            F.array_join(written, ",").alias("spans"),
        )
    )
