"""Quality rules, toxicity and benchmark decontamination: exact statistics, held-out accuracy and planted cases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from trafficlens.llm import decontamination, near_duplicates, quality, toxicity


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_plain_python(documents, odd_texts, data_dir, spark):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = odd_texts + real + ["a b c a b c a", "x\nx\n\nx \n y", "# | <b> a", "a a a a"]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        expected = statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_clean_texts_stay(documents, prose):
    clean = [prose(60 + 5 * i, i) for i in range(150)]
    junk = [" ".join(w + "###" for w in prose(100, 1000 + i).split()) for i in range(30)]
    rows = {r.doc_id: r.kept for r in quality.judge_quality(documents(clean + junk)).collect()}
    assert all(rows[i] for i in range(150)) and not any(rows[i] for i in range(150, 180))


def test_quality_filter_keeps_columns_and_works_without_python(documents, prose):
    docs = documents([prose(80, i) for i in range(10)] + ["short", None])
    kept = quality.keep_good_quality(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(10))
    assert quality.keep_good_quality(docs.limit(0)).count() == 0


def test_verdicts_change_gradually_as_a_group_grows(spark, prose):
    def long_words(seed):
        return " ".join(w + w for w in prose(100, seed).split())

    others = [(1000 + i, long_words(i), "en", "b") for i in range(40)]
    distance = {}
    for size in (49, 50):
        group = [(i, prose(100, 100 + i), "en", "a") for i in range(1, size)]
        docs = spark.createDataFrame([(0, long_words(99), "en", "a"), *group, *others], "doc_id long, text string, lang string, source string")
        rows = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
        assert len(rows) == size + 40 and not rows[0].kept and all(rows[i].kept for i in range(1, size))
        distance[size] = rows[0].distance
    assert abs(distance[50] / distance[49] - 1) < 0.3


def test_small_groups_are_compared_with_their_language(spark, prose):
    texts = [(i, prose(100, i), "en", "a") for i in range(100)] + [(200 + i, " ".join(w * 3 for w in prose(100, i).split()), "de", f"s{i}") for i in range(60)]
    alone = [(300, prose(100, 300), "en", "new"), (301, " ".join(w * 3 for w in prose(100, 301).split()), "en", "newer")]
    docs = spark.createDataFrame(texts + alone, "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert len(rows) == 162 and rows[300] and not rows[301] and all(rows[200 + i] for i in range(60))


def test_fit_equals_plain_covariance_of_the_core(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(4000, 5)) * 3 + 7
    rows[:600] += 60  # far outliers, which must not move the fit
    frame = spark.createDataFrame([("g", *map(float, r)) for r in rows], "fit_group string, " + ", ".join(f"{f} double" for f in quality.FEATURES))
    fit = quality.fit_groups(frame).first()
    factor = np.zeros((5, 5))
    for i in range(5):
        for j in range(i + 1):
            factor[i, j] = fit[f"l{i}{j}"]
    assert np.allclose([fit[f"m{i}"] for i in range(5)], 7, atol=0.4)
    assert np.allclose(np.diag(factor @ factor.T) - np.square(quality.LEAST_SPREAD), 9, rtol=0.35)


def test_severity_separates_held_out_texts(spark, documents, prose):
    # Made-up insults; half of the texts are labelled.
    insults, draw = ["blorp", "snarfle", "grumbus", "fnordish"], random.Random(2)
    texts = []
    for i in range(600):
        words = prose(40, i).split()
        if i % 3 == 0:
            for _ in range(1 + i % 5):
                words.insert(draw.randrange(len(words)), draw.choice(insults) + draw.choice(["", "s", "ly,"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(999, None)], "doc_id long, toxic int")
    docs = documents([*texts, None, ""])
    model = toxicity.fit(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    rows = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    right = sum(rows[i].toxic == (i % 3 == 0) for i in range(300, 600))
    assert right >= 290 and not rows[600].toxic and not rows[601].toxic
    many, few = ([rows[i].expected_severity for i in range(300, 600, 3) if i % 5 == n] for n in (4, 0))
    assert np.mean(many) > np.mean(few)


def test_severity_without_labels_or_rows(spark, documents):
    docs = documents(["one text", None])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxic for r in toxicity.score_severity(docs, model).collect()] == [False, False]
    assert toxicity.score_severity(docs.limit(0), model).count() == 0


def test_benchmark_items_are_found_exact_and_paraphrased(spark, documents, odd_texts, prose):
    items = [prose(30 + i, 500 + i, vocabulary=400) for i in range(40)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)] + [(90, None, "x"), (91, "", "x")], "item_id long, text string, bucket string")
    draw, texts, planted = random.Random(8), list(odd_texts), set()
    for i, item in enumerate(items[:30]):
        words = item.split()
        if i % 2:  # a tenth of the words replaced
            for _ in range(len(words) // 10):
                words[draw.randrange(len(words))] = "other"
        planted.add((len(texts), i))
        texts.append(f"{prose(i * 7, i, 400)} {' '.join(words).upper()}, {prose(90, i + 50, 400)}")
    texts += [prose(200, 900 + i, 400) for i in range(40)]
    docs = documents(texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(docs, benchmark, block_items=25).collect()}
    assert found == planted
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in planted}


def test_items_are_found_among_repeated_words(spark, documents, prose):
    items = [prose(24, 700 + i, vocabulary=3000) for i in range(40)] + ["name | size | colour | price"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rare, texts, planted = items[39].split()[0], [prose(300, 800 + i, 3000) for i in range(60)], set()
    for i, item in enumerate(items[:30]):
        words = item.split()
        if i % 3 == 2:  # two words replaced
            words[5] = words[11] = "other"
        around = " ".join(["|" if i % 2 else rare] * 60)
        planted.add((len(texts), i))
        texts.append(f"{around} {' '.join(words)} {around}")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(documents(texts), benchmark).collect()}
    assert found == planted


def test_unchanged_copies_are_found_whatever_surrounds_them(spark, documents, prose):
    items = [prose(6, 700 + i, vocabulary=300) for i in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(70 + i, i, 300)} {item} {prose(70, 300 + i, 300)}" for i, item in enumerate(items)]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(documents(texts), benchmark).collect()}
    assert found >= {(i, i) for i in range(len(items))}


def test_windows_count_each_word_once():
    draw = np.random.default_rng(6)
    values, words = draw.normal(size=(12, 4)), [set(draw.integers(0, 12, n).tolist()) for n in (5, 9, 0, 3, 12, 12, 1)]
    ids, segment = (np.array(c) for c in zip(*[(w, s) for s, some in enumerate(words) for w in sorted(some)]))
    windows = decontamination._window_sums(values, ids, segment)
    for window, here, following in zip(windows, words, [*words[1:], set()], strict=True):
        assert np.allclose(window, values[sorted(here | following)].sum(0))


def test_decontamination_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_passages(documents(["a b"]), none).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.find_benchmark_passages(documents(["a b"]).limit(0), some).count() == 0


def test_words_are_plain_and_sums_equal_a_loop():
    texts = ["  A, (b)\n--\t\u00c9t\u00e9! ", None, "", "x"]
    lengths, words = decontamination.plain_words(pa.array(texts))
    assert lengths.tolist() == [4, 1, 1, 1] and words.to_pylist() == ["a", "b", "--", "\u00e9t\u00e9", "", "", "x"]
    draw = np.random.default_rng(3)
    values, picked, group = draw.normal(size=(9, 4)), draw.integers(0, 9, 300), np.sort(draw.integers(0, 40, 300) ** 2 // 40)
    groups, sums = decontamination._sums(values, picked, group)
    assert sorted(groups) == sorted(set(group.tolist()))
    assert all(np.allclose(total, values[picked[group == g]].sum(0)) for g, total in zip(groups, sums))


def test_common_subsequence_equals_the_table_method():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(1, 25))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        masks = {}
        for i, word in enumerate(b):
            masks[word] = masks.get(word, 0) | 1 << i
        assert decontamination.common_subsequence(a, masks, len(b))[1] == table[-1][-1]


def test_filters_keep_whole_rows_whatever_the_columns_are_called(documents, prose, odd_texts, spark):
    texts = odd_texts + [prose(200, 50 + i) for i in range(60)]
    texts += [texts[-1], "benchmark " + texts[-2]]
    docs = documents(texts)
    items = spark.createDataFrame([(1, texts[-2])], "item_id long, text string")
    for kept in (quality.keep_good_quality(docs), near_duplicates.drop_near_duplicates(docs), decontamination.drop_contaminated(docs, items)):
        rows = kept.collect()
        assert kept.columns == docs.columns and 40 < len(rows) < len(texts)
        assert all(r.text == texts[r.doc_id] and r.rejected == "rejected" for r in rows)
