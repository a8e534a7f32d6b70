"""Near duplicates and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from trafficlens.llm import dart_minhash, near_duplicates, repeated_passages
from trafficlens.llm.tokens import plain_word


def edited(text, changes, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def similarity(a, b):
    def shingles(text):
        words = list(map(plain_word, text.split()))
        n = min(5, len(words))
        return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))

    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def brute_force_classes(texts):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "").split() and (texts[j] or "").split() and similarity(a, texts[j]) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in range(len(texts))}


def test_classes_equal_brute_force(documents, odd_texts, prose):
    texts = odd_texts + [prose(3, 9), prose(3, 9) + "."]
    for seed in range(12):
        base = prose(150, seed)
        # A chain: neighbours are similar, its ends are not.
        chain = [base]
        for step in range(5):
            chain.append(edited(chain[-1], 2, seed * 10 + step))
        texts += [*chain, base, base.upper(), edited(base, 40, seed)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert got == brute_force_classes(texts)


def test_one_document_of_each_class_stays(documents, prose):
    docs = documents([prose(80, 1), prose(80, 2), prose(80, 1), None, None])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4] and kept.columns == docs.columns
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    # Numbered against the direction of the path, so that labels have far to travel.
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = {r.node: r.component for r in near_duplicates.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    for share in (0.3, 0.6, 0.9):
        common, own = draw.integers(1, 2**62, int(200 * share)), draw.integers(1, 2**62, (2, 200 - int(200 * share)))
        # Some shingles occur several times.
        sides = [np.concatenate([common, common[:20], side]).astype(np.uint64) for side in own]
        owner = np.repeat([0, 1], [len(s) for s in sides])
        rows = dart_minhash.signatures(owner, np.concatenate(sides), 3, 4000)
        both = len(common) + 20
        assert abs((rows[0] == rows[1]).mean() - both / (2 * len(sides[0]) - both)) < 0.04
        assert not rows[2].any()


def without_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        drop = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(drop), b" ".join(x for i, x in enumerate(w) if i not in drop).decode()))
    return out


@pytest.mark.parametrize("frequent_runs", [10_000, 3])
def test_repeated_passages_equal_brute_force(documents, odd_texts, prose, monkeypatch, frequent_runs):
    monkeypatch.setattr(repeated_passages, "FREQUENT_RUNS", frequent_runs)
    passage, line = prose(50, 77), prose(35, 78)
    texts = odd_texts + [prose(60, 3) + " " + passage + " " + prose(20 + i, 100 + i) for i in range(12)]
    texts += [f"{prose(9, i)} {line} {prose(i, i + 1)}" for i in range(20)] + ["la " * 90, "a b c " * 30, prose(34, 5), prose(34, 5), prose(35, 6), prose(35, 6)]
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(documents(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == without_repeats(texts, 35)


@pytest.mark.parametrize("most_bits", [1 << 5, 1 << 29])
def test_a_phrase_in_many_surroundings_is_kept(documents, prose, monkeypatch, most_bits):
    # One phrase of eight words is a minimiser of many texts; the smallest tables send every window alone.
    monkeypatch.setattr(repeated_passages, "FREQUENT_RUNS", 20)
    monkeypatch.setattr(repeated_passages, "MOST_BITS", most_bits)
    phrase, passage = prose(8, 900), prose(40, 901)
    texts = [f"{prose(30, i)} {phrase} {prose(30, 300 + i)}" for i in range(120)] + [f"{prose(5, 600 + i)} {passage} {phrase}" for i in range(3)]
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(documents(texts)).collect()}
    expected = without_repeats(texts, 35)
    assert [rows[i] for i in range(len(texts))] == expected and [n for _, n, _ in expected] == [0] * 120 + [48] * 3


def test_repeated_passages_of_an_empty_table(documents):
    assert repeated_passages.remove_repeated_passages(documents(["x"]).limit(0)).count() == 0
