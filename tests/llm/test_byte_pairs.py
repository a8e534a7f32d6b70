"""Byte-level BPE against the tokenizer library, in both directions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm.byte_pairs import BytePairs, Decoder, decoded, encode_texts
from trafficlens.llm.tokens import vocabulary_path

PATH = vocabulary_path(name="byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
OURS = BytePairs(PATH, words=100)
DECODER = Decoder(PATH)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abtheZé'srlv.,! \n\t\x1c\x85　͸漢字🙂19<|endoftext|>"), max_size=60))
def test_ids_equal_the_librarys(text):
    assert OURS.encode([text])[0].tolist() == library_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50256), max_size=30))
def test_any_ids_decode_like_the_librarys(ids):
    assert DECODER.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_long_runs_and_words_without_spaces():
    texts = ["a" * 100_001, "ab" * 5000, " " * 3000 + "x", "é" * 999, "<|endoftext|>" * 3 + "end", "漢字" * 2000]
    assert [i.tolist() for i in OURS.encode(texts)] == [library_ids(t) for t in texts]


def test_texts_longer_than_a_stretch(monkeypatch, prose):
    monkeypatch.setattr("trafficlens.llm.byte_pairs.STRETCH", 50)
    texts = [prose(300, 4) + "  \n two  spaces " + "x" * 200, prose(30, 5), "", None]
    assert [i.tolist() for i in OURS.encode(texts)] == [library_ids(t) for t in texts]


def test_tables_survive_the_round_trip(documents, odd_texts, data_dir, spark):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = odd_texts + real
    encoded = encode_texts(documents(texts), PATH)
    rows = {r.doc_id: r for r in encoded.withColumn("text", decoded(PATH)("ids")).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == library_ids(text) and rows[i].text == (text or "")


@pytest.mark.parametrize("texts, ids", [([], []), (["a", "a"], [3, 3]), (["a", None], [None, None])])
def test_empty_tables_repeated_rows_and_null_ids(documents, texts, ids):
    rows = encode_texts(documents(texts, ids), PATH).withColumn("text", decoded(PATH)(F.col("ids"))).collect()
    assert sorted((r.doc_id, r.text) for r in rows if r.doc_id) == sorted((i, t or "") for i, t in zip(ids, texts) if i)
    assert len(rows) == len(texts)
