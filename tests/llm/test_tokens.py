"""Tokenising, packing and token files against direct encoding with the tokenizer library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trafficlens.llm import packing, token_files
from trafficlens.llm.huffman import Codec, code_lengths
from trafficlens.llm.tokens import WordTokenizer, vocabulary_path


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abZé'.,! \n\t19ΣİßḰ<|>endoftx%&-_"), max_size=40))
def test_remembered_words_encode_like_the_library(text):
    tokenizer = test_remembered_words_encode_like_the_library.__dict__.setdefault("t", WordTokenizer(vocabulary_path(), words=50, stems=50))
    direct = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == direct


def ids_crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once(documents, odd_texts, prose, encode):
    texts = odd_texts + [prose(n, n) for n in range(1, 400, 7)]
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=256)
    rows = packing.pack_sequences(documents(texts), vocabulary_path(), limits, pool=16).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = encode(texts[doc_id]) + [1]
        pieces = pieces.sort_values("start")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and pieces.length.sum() == len(ids)
        assert set(pieces.doc_tokens) == {len(ids)}
        assert [ids_crc(ids[s : s + n]) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert set(rows.doc_id) == set(range(len(texts)))
    for _, pieces in rows.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
        assert pieces.length.sum() <= 256 and len(pieces) <= 4


def test_packing_respects_the_loss_limit(spark, prose, documents):
    # Made-up instruction examples: a prompt that bears no loss, and an answer.
    rows = [(i, prose(5 + i % 40, i), prose(1 + 3 * i % 50, -i)) for i in range(200)]
    limits = packing.Limits(tokens=300, segments=8, loss_tokens=120)
    packed = packing.pack_sequences(
        spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1), vocabulary_path(), limits, prompt_col="prompt", pool=64
    ).toPandas()
    sums = packed.groupby("sequence_id")[["length", "loss_tokens"]].sum()
    assert sums.length.max() <= 300 and sums.loss_tokens.max() <= 120
    # Each sequence but the last is full in one of the dimensions.
    full = (sums.length == 300) | (sums.loss_tokens == 120) | (packed.groupby("sequence_id").size() == 8)
    assert full.mean() > 0.9


def test_token_files_round_trip(spark, documents, odd_texts, prose, encode, tmp_path):
    texts = odd_texts + [prose(n * 9, n) for n in range(60)]
    ids = [None, *range(len(texts) - 1, 0, -1)]
    path = str(tmp_path / "files")
    token_files.write_token_files(documents(texts, ids), path, vocabulary_path(), end_id=2, block_tokens=3000)
    rows = token_files.read_token_files(spark, path).toPandas()
    expected = {i: encode(t) + [2] for i, t in zip(ids, texts)}
    start = 0
    for doc_id in sorted(expected, key=lambda i: -1 if i is None else i):
        row = rows[rows.doc_id.isna() if doc_id is None else rows.doc_id == doc_id].iloc[0]
        assert (row.start, row.n_tokens) == (start, len(expected[doc_id]))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[doc_id]
        start += len(expected[doc_id])


def test_empty_tables(spark, documents, tmp_path):
    empty = documents(["x"]).limit(0)
    assert packing.pack_sequences(empty, vocabulary_path()).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), vocabulary_path())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=300), st.integers(6, 12), st.integers(1, 50))
def test_block_codec_round_trip(ids, limit, stride):
    ids = np.array(ids)
    lengths = code_lengths(np.bincount(ids), limit)
    assert lengths.max() <= limit and sum(2.0 ** -lengths[lengths > 0].astype(float)) <= 1
    sizes = np.array([len(ids) // 3, len(ids) - len(ids) // 3])
    codec = Codec(lengths)
    assert codec.decode(codec.encode(ids, sizes[sizes > 0], stride)).tolist() == ids.tolist()


def test_code_lengths_are_optimal():
    """Without a binding limit the total length equals that of a plain Huffman tree."""
    import heapq

    counts = np.random.default_rng(3).zipf(1.5, 60)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    assert int((code_lengths(counts, 25) * counts).sum()) == total
