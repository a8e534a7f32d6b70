"""Finding credentials in texts: known forms, and random strings betrayed by how badly they tokenise.

Words that people write are short sequences of frequent tokens; random strings
break into fragments of one to three characters. A string whose characters per
token fall below a threshold is therefore reported as random, unless it has the
form of a published digest or identifier, which look random but are no secrets.
The threshold is lower for short strings and for letters alone, which names in
program code resemble.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tokens import Span, clear_of, ordered_spans, sha256_hex

KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")
SECRETS_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How rank files of the public byte-level vocabularies split a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Strings that could be encoded keys: one run of the Base64 and URL-safe alphabets.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_LONG = 20
_DIGIT = re.compile(r"[0-9]")
# A capital behind a small letter, which words and names at the start of a sentence lack.
_MIXED_CASE = re.compile(r"[a-z][^A-Z]*[A-Z]")
_SEPARATORS = re.compile(r"[+/_=-]+")
# Published identifiers: hexadecimal digests (MD5 to SHA-512), UUIDs, and plain numbers with separators.
_HARMLESS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9/_=+-]+)",
    re.IGNORECASE,
)
# Hexadecimal numbers and times of day with their date.
_NUMBER = re.compile(r"[+-]?0x[0-9a-f]+|[0-9-]{8,10}T[0-9-]+Z?", re.IGNORECASE)


@dataclass(frozen=True)
class TokenEfficiency:
    """When a string counts as random: at most so many characters per token over a rank file's vocabulary.

    ``most_if_wordlike`` holds for strings under 20 characters and for those without a digit.
    """

    ranks_path: str
    most_chars_per_token: float = 2.2
    most_if_wordlike: float = 1.8


def known_secrets(text: str) -> list[Span]:
    """Assignments of at least six characters, access key ids and long hexadecimal strings."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return spans


@functools.lru_cache(maxsize=1)
def _token_counter(ranks_path: str) -> Callable[[str], int]:
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _is_random(word: str, rule: TokenEfficiency) -> bool:
    digit = _DIGIT.search(word)
    if not (digit or _MIXED_CASE.search(word)) or _HARMLESS.fullmatch(word):
        return False
    count = _token_counter(rule.ranks_path)
    if digit and len(word) >= _LONG:
        return len(word) <= rule.most_chars_per_token * count(word)
    # Separators are tokens of their own and would make names of several short words look random.
    bare = _SEPARATORS.sub("", word)
    return not _NUMBER.fullmatch(word) and len(bare) <= rule.most_if_wordlike * count(bare)


def random_strings(text: str, rule: TokenEfficiency) -> list[Span]:
    """Strings of 12 characters or more that hold digits or mix cases, tokenise badly and are no digest or identifier."""
    return [(m.start(), m.end(), "random") for m in _CANDIDATE.finditer(text) if _is_random(m[0], rule)]


def find_secrets(text: str, rule: TokenEfficiency) -> list[Span]:
    """Known forms, and random strings that no known form already covers."""
    known = known_secrets(text)
    return known + clear_of(random_strings(text, rule), known)


def scan_secrets(docs: DataFrame, rule: TokenEfficiency) -> DataFrame:
    """One row per document: counts by kind, the digest of the known spans, and all spans as ``kind:start:end``.

    Positions are code points, ends exclusive. Null and empty texts have no
    spans. Repeated rows give repeated results; null doc_ids stay null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                spans = find_secrets(text or "", rule)
                known = [s for s in spans if s[2] != "random"]
                count = {kind: sum(s[2] == kind for s in spans) for kind in KINDS}
                rows.append((doc_id, *count.values(), sha256_hex(",".join(ordered_spans(known, KINDS))), ",".join(ordered_spans(spans, KINDS))))
            types = [pa.int64()] * 5 + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * len(types)
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SECRETS_SCHEMA)


def redact_secrets(docs: DataFrame, rule: TokenEfficiency, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask`` (overlapping ones by a single one).

    Texts without secrets, null ones included, stay as they are.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask_spans(t, find_secrets(t, rule), mask) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", redact("text"))


def mask_spans(text: str, spans: list[Span], mask: str) -> str:
    kept, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])
