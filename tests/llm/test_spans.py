"""Personal data and secrets against plain regular expressions, and what the learned parts add. All identifiers and keys are made up."""

import hashlib
import random
import re

from trafficlens.llm import pii, secrets
from trafficlens.llm.tokens import vocabulary_path

RULE = secrets.TokenEfficiency(vocabulary_path(name="byte_bpe_50k.tiktoken"))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected_identifiers(text):
    spans = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end(), "phone"))
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(spans)]


def expected_secrets(text):
    spans = [
        (m.start(), 0, m.end(), "assign")
        for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(spans)]


def noisy_texts(alphabet, pieces, n=400):
    draw = random.Random(5)
    return ["".join(draw.choice(pieces) if draw.random() < 0.3 else draw.choice(alphabet) for _ in range(draw.randrange(1, 60))) for _ in range(n)]


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_known_identifiers_equal_plain_patterns(documents, odd_texts, data_dir, spark):
    pieces = ["a@b.c", "x.y@m-1.org", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-9999", "@", "é", "00012.3.4.5"]
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = odd_texts + noisy_texts("0123456789.@ -+()ab\n", pieces) + real + ["1" * 6000 + ".2.3.4", "@" * 5000, "+1" + "(" * 5000]
    rows = {r.doc_id: r for r in pii.find_identifiers(documents(texts)).collect()}
    for i, text in enumerate(texts):
        expected = expected_identifiers(text or "") if len(text or "") < 6000 or i < len(texts) - 3 else None
        if expected is None:
            continue
        assert rows[i].base_sha256 == digest(expected), text
        assert set(expected) <= set(filter(None, rows[i].spans.split(",")))
        assert [rows[i][f"n_{k}"] for k in pii.KINDS] == [sum(e.startswith(k) for e in expected) for k in pii.KINDS]


def test_context_reveals_identifiers_of_unknown_form(documents):
    mails = [f"please write to person{i}@mail{i}.example.com for details {i % 7}x" for i in range(20)]
    texts = mails + ["please write to someone(at)host9 for details", "we saw gate 9917x and left", "please write to nobody for details"]
    rows = {r.doc_id: r for r in pii.find_identifiers(documents(texts)).collect()}
    assert rows[20].n_found == 1 and rows[20].spans == "email:16:32"
    assert rows[21].spans == "" and rows[22].spans == ""
    assert pii.find_identifiers(documents(["x"]).limit(0)).count() == 0


def test_a_string_is_an_identifier_only_where_a_trusted_pattern_encloses_it(documents):
    mails = [f"please write to person{i}@mail{i}.example.com for details" for i in range(20)]
    texts = mails + ["please write to 2024-01 for details, the report of 2024-01 was long", "the report of 2024-01 was long", "see 2024-01"]
    rows = {r.doc_id: r.spans for r in pii.find_identifiers(documents(texts)).collect()}
    assert [rows[i] for i in (20, 21, 22)] == ["email:16:23", "", ""]


def test_discovery_follows_chains_of_patterns_to_their_end(spark):
    # Each pattern of a level encloses all strings of that level and one of the next.
    levels, size = 7, 8
    rows = [
        (f"{n}-{i}", 0 if n == 0 else None, f"pattern {level} {p}")
        for level in range(levels) for p in range(size) for n, i in [*((level, i) for i in range(size)), (level + 1, p)]
    ]
    found = pii.discover(spark.createDataFrame(rows, "instance string, kind int, pattern string")).collect()
    assert sorted({(r.instance, r.kind) for r in found}) == [(f"{n}-{i}", 0) for n in range(1, levels + 1) for i in range(size)]


def test_known_secrets_equal_plain_patterns(documents, odd_texts, data_dir, spark):
    pieces = ['token = "', "API_key:", "passwd=", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", "ſecret=abcdefg"]
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = odd_texts + noisy_texts("abcdefAKI0123=: \"'/+", pieces) + real
    rows = {r.doc_id: r for r in secrets.scan_secrets(documents(texts), RULE).collect()}
    for i, text in enumerate(texts):
        expected = expected_secrets(text or "")
        assert rows[i].base_sha256 == digest(expected), text
        assert set(expected) <= set(filter(None, rows[i].spans.split(",")))


def test_random_strings_are_found_and_identifiers_are_not(documents):
    random_key = "q9Zx7LmW2vKp8RtY4bNc6HsD"
    texts = [
        f"use {random_key} today", "id 550e8400-e29b-41d4-a716-446655440000 here", "order 2024-01-02-2024-01-03-77",
        "see internationalization_of_the_report_2024 now", "md5 D41D8CD98F00B204E9800998ECF8427E",
    ]
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(documents(texts), RULE).collect()}
    assert found[0] == f"random:4:{4 + len(random_key)}"
    assert [found[i] for i in (2, 3, 4)] == ["", "", ""] and "random" not in found[1]


def test_short_keys_and_keys_of_letters_alone_are_found():
    draw = random.Random(9)  # the keys are made up for the test
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet, length in ((letters + "0123456789", 12), (letters + "0123456789", 16), (letters + "0123456789-_", 16), (letters, 32)):
        keys = ["".join(draw.choices(alphabet, k=length)) for _ in range(300)]
        found = sum(secrets.find_secrets(f"use {key} today", RULE) == [(4, 4 + length, "random")] for key in keys)
        assert found >= 285, (alphabet, length)


def test_ordinary_long_words_are_no_secrets():
    text = """Internationalization Donaudampfschifffahrt getElementById HttpServletRequest PyUFunc_DD_D max_value_of_x_2
    2024-11-05T17:42:03.506218Z 20241105T174203Z 20221008T140028Z 0x1db622a5518016 docs/api/v2/index org/pep-0376/ CONSTANT_NAME_2 README-2024-01"""
    assert secrets.find_secrets(text, RULE) == []


def test_redaction_masks_spans_and_keeps_rows(documents):
    texts = ['a token = "abcdef0123456789abcdef0123" b', "clean", None, ""]
    docs = documents(texts)
    rows = {r.doc_id: r for r in secrets.redact_secrets(docs, RULE).collect()}
    assert [rows[i].text for i in range(4)] == ['a [secret]" b', "clean", None, ""]
    assert secrets.redact_secrets(docs, RULE).columns == docs.columns
