"""The queries over a folder of tables, and the pipeline from raw documents to packed sequences."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trafficlens.llm import queries
from trafficlens.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def _crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _check_sequences(pieces, ids):
    """Every id lies in one piece, and pieces fill their sequences without gaps."""
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert _crc32([*ids[p.doc_id], 1][p.start : p.start + p.length]) == p.ids_crc32
    for of, place in ((by_document, "start"), (by_sequence, "offset")):
        for some in of.values():
            at = 0
            for p in sorted(some, key=lambda p: p[place]):
                assert p[place] == at
                at += p.length
            assert at == len(ids[some[0].doc_id]) + 1 if place == "start" else at <= 2048
    return by_document, by_sequence


def test_packed_sequences_hold_every_id_once(spark, folder, ids):
    by_document, by_sequence = _check_sequences(queries.packed_sequences(spark, folder).collect(), ids)
    total = sum(len(some) + 1 for some in ids.values())
    assert by_document.keys() == ids.keys() and len(by_sequence) * 2048 < total * 1.05 + 2048


def test_token_files_hold_documents_in_order(spark, folder, ids):
    at = 0
    for r in sorted(queries.coded_token_files(spark, folder).collect(), key=lambda r: r.doc_id):
        own = [*ids[r.doc_id], 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(own), _crc32(own))
        at += len(own)
    assert at == sum(len(some) + 1 for some in ids.values())


def test_repeated_windows_are_removed_from_real_texts(spark, folder, texts):
    words = {i: t.encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    rows = {r.doc_id: tuple(r)[1:] for r in queries.unrepeated_text(spark, folder).collect()}
    for doc, w in words.items():
        drop = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in drop)
        assert rows[doc] == (len(w), len(drop), hashlib.sha256(kept).hexdigest())


def test_pipeline_packs_what_every_stage_keeps(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == names, name
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    good, single, clean, masked = left.values()
    assert texts.keys() > good.keys() > single.keys() >= clean.keys() == masked.keys()
    assert all(len(texts[i].split()) >= 50 and text == texts[i] for i, text in clean.items())
    assert len(set(single.values())) == len(single)

    tokenizer = Tokenizer.from_file(vocabulary_path())
    packed = corpus_pipeline.run(spark, folder)
    by_document, _ = _check_sequences(
        packed.collect(), {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in masked.items()}
    )
    assert by_document.keys() == masked.keys()
