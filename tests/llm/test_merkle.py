"""Hash trees against a plain construction level by level, and proofs that show changed rows."""

import functools
import hashlib
import zlib

import numpy as np
import pytest

from trafficlens.config import new_output_dir
from trafficlens.llm import merkle
from trafficlens.llm.queries import tampered_rows_found


def h(*parts):
    return hashlib.sha256("".join("-" if p is None else p for p in parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, i):
    found = []
    for level in tree[:-1]:
        found += [level[i ^ 1]] if i ^ 1 < len(level) else []
        i //= 2
    return found


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 31, 33])
@pytest.mark.parametrize("extra", [0, 2])
def test_closed_form_positions_address_the_log(leaves, extra):
    digests = [h(str(i)) for i in range(leaves)]
    height = (leaves - 1).bit_length() + extra
    log = merkle.append_log(digests, height)
    level = digests
    for k in range(height + 1):
        at = merkle.positions(k, np.arange(len(level)), leaves)
        assert [log[p] for p in at] == level
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]


def expected(rows):
    """doc_id -> (leaf, subroot, root, proof hash, verified) of (doc_id, source, lang, n_chars, text) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([h(*map(field, r)) for r in groups[g]]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    out = {}
    for k, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            proof = siblings(trees[g], i) + siblings(top, k)
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            out[row[0]] = (trees[g][0][i], trees[g][-1][0], top[-1][0], h(*proof), not changed)
    return out


@pytest.mark.parametrize("scale, height", [("sf0.001", 3), ("odd", 12)])
def test_manifest_of_a_corpus_equals_plain_trees(spark, data_dir, monkeypatch, scale, height):
    # Trees over several tiers need far more rows at the usual height.
    monkeypatch.setattr(merkle, "write_manifest", functools.partial(merkle.write_manifest, tier_height=height))
    docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    want = expected([tuple(r) for r in docs.dropDuplicates(["doc_id"]).collect()])
    if docs.count() != len(want):
        pytest.skip("repeated ids are tested below")
    got = {r.doc_id: r for r in tampered_rows_found(spark, f"{data_dir}/{scale}").collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in got.items()} == want
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_null_changed_and_missing_rows(spark):
    rows = [("a", 1, h("x")), ("a", 1, h("x")), ("a", None, h("y")), (None, 2, h("z")), ("b", 3, h("w")), ("b", 4, h("v"))]
    frame = spark.createDataFrame(rows, "tree string, key long, digest string").selectExpr("*", "1 AS place", "2 AS leaves", "3 AS piece")
    path = new_output_dir(spark, "manifest")
    merkle.write_manifest(frame, path)
    proofs = merkle.read_proofs(spark, path)
    assert all(r.verified for r in merkle.verify(frame, proofs).collect())
    now = spark.createDataFrame([(1, h("x")), (1, h("x")), (None, h("new")), (2, h("z")), (4, h("v")), (9, h("u"))], "key long, digest string")
    checked = sorted((str(r.key), r.verified) for r in merkle.verify(now, proofs).collect())
    assert checked == [("1", True), ("1", True), ("2", True), ("3", False), ("4", True), ("None", False)]


def test_empty_table_gives_an_empty_manifest(spark):
    path = new_output_dir(spark, "manifest")
    merkle.write_manifest(spark.createDataFrame([], "tree string, key long, digest string"), path)
    assert merkle.read_proofs(spark, path).count() == 0
