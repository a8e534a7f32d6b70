"""Quality rules on text statistics, and robust outliers among the texts that pass them.

Everything here is a DataFrame expression that runs inside the JVM. Fixed rules
reject texts that are too short or repeat themselves. Of the rest, each
(lang, source) group gets a minimum-covariance-determinant estimate: centre and
covariance of the tightest part of the group, found by repeatedly refitting on
the rows nearest to the last fit. Texts far from their group's centre in
Mahalanobis distance are rejected. The estimate ignores up to a quarter of bad
rows, which plain means and covariances would absorb. A few texts say little
about their group, so small groups borrow from the estimate of their language,
the less the larger they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.operators.common import broadcast_if_small

# ASCII white space: space, and tab to carriage return.
_SPACES = " \t\n\x0b\f\r"
_BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
GROUP = ("lang", "source")
# Fits of up to this many groups go to the rows; with more, rows and fits meet by group.
MANY_GROUPS = 100_000
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats")
# Spread that each feature always has, added to the covariance. It keeps groups
# whose clean texts are all alike (no symbols, no repeated line) from rejecting small departures.
LEAST_SPREAD = (1.0, 0.5, 0.05, 0.1, 0.1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(windows: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Windows are sorted by hash, so equal ones are neighbours; each repeated one
    then covers the words up to the next repeated one, three at most.
    """

    def repeated_starts(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda w, i: F.get(ordered, i + 1)["h"].eqNullSafe(w["h"]) | F.get(ordered, i - 1)["h"].eqNullSafe(w["h"]),
        )
        return F.array_sort(F.transform(again, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        each = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, repeated_starts), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each whole ``text`` (null: no words)."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    no_words = F.array().cast("array<string>")
    split = docs.withColumns(
        {
            "_words": F.when(trimmed != "", F.split(trimmed, _BETWEEN_WORDS)).otherwise(no_words),
            "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != ""),
        }
    )
    n = F.size("_words")
    # The last two words start no window of three.
    windows = _let(
        F.col("_words"),
        lambda words: F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), 1, n - 2),
    )
    repeats = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0))
    return split.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(n > 2, repeats).otherwise(0).cast("long"),
        }
    ).drop("_words", "_lines")


def _features() -> dict[str, Column]:
    """Statistics on scales where clean texts of one kind scatter evenly."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return dict(
        zip(
            FEATURES,
            (F.log1p("n_words"), F.col("word_chars") / words, F.log1p(F.col("n_symbols") / words), F.col("n_dup_lines") / lines,
             F.col("n_repeat_words") / words),
        )
    )


def _factored(fits: DataFrame) -> DataFrame:
    """Replace each covariance C (c00..) by its Cholesky factor L (l00..), with the reciprocal of its diagonal (r0..).

    The factor is built a column at a time as an array of its entries so far, so
    each entry is computed once.
    """
    p = len(FEATURES)
    names = [f"l{i}{j}" for i in range(p) for j in range(i + 1)]

    def entry_after(i: int, j: int) -> Callable[[Column], Column]:
        def extend(found: Column) -> Column:
            def at(row: int, column: int) -> Column:
                return F.get(found, F.lit(row * (row + 1) // 2 + column))

            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - at(i, k) * at(j, k)
            return F.concat(found, F.array(F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / at(j, j)))

        return extend

    found = F.array().cast("array<double>")
    for i in range(p):
        for j in range(i + 1):
            found = _let(found, entry_after(i, j))
    solved = fits.withColumn("_l", found)
    entries = [F.get("_l", F.lit(n)).alias(name) for n, name in enumerate(names)]
    return solved.select("fit_group", *[f"m{i}" for i in range(p)], *entries).withColumns({f"r{i}": 1 / F.col(f"l{i}{i}") for i in range(p)})


def _squared_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each row to its group's factored fit.

    Where the groups are few enough, their fits go to the rows, so a large group stays spread.

    Solving L y = x - centre gives the distance as the squared length of y.
    """
    p = range(len(FEATURES))
    out = rows.join(broadcast_if_small(fits, MANY_GROUPS), "fit_group")
    for i in p:
        known = sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y{i}", (F.col(FEATURES[i]) - F.col(f"m{i}") - known) * F.col(f"r{i}"))
    return out.select(*rows.columns, sum((F.col(f"y{i}") * F.col(f"y{i}") for i in p), F.lit(0.0)).alias("distance"))


def fit_groups(rows: DataFrame, steps: int = 4, core: float = 0.75) -> DataFrame:
    """Centre (m0..) and factored covariance of the tightest ``core`` share of every ``fit_group``.

    Starts from medians and quartile distances; each step keeps the nearest rows
    and refits, which never increases the covariance determinant. A fit is one
    row per group, whatever the group's size, and every sum is partly formed
    before the shuffle.
    """
    p = range(len(FEATURES))
    floor = [F.lit(s * s) for s in LEAST_SPREAD]
    quartiles = [F.percentile_approx(f, [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i, f in enumerate(FEATURES)]
    start = rows.groupBy("fit_group").agg(*quartiles)
    # Quartiles of a normal distribution lie 1.349 standard deviations apart.
    fits = _factored(start.select(
        "fit_group",
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in p],
        *[(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 + floor[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in p for j in range(i + 1)],
    )).checkpoint()
    # Share of a normal sample's variance that its nearest three quarters keep, in five dimensions.
    kept_variance = 0.708
    for _ in range(steps):
        measured = _squared_distance(rows, fits)
        near = measured.groupBy("fit_group").agg(F.percentile_approx("distance", core, 10_000).alias("reach")).checkpoint()
        fits = _factored(
            measured.join(broadcast_if_small(near, MANY_GROUPS), "fit_group")
            .where(F.col("distance") <= F.col("reach"))
            .groupBy("fit_group")
            .agg(
                *[F.avg(FEATURES[i]).alias(f"m{i}") for i in p],
                *[(F.covar_pop(FEATURES[i], FEATURES[j]) / kept_variance + (floor[i] if i == j else 0.0)).alias(f"c{i}{j}") for i in p for j in range(i + 1)],
            )
        ).checkpoint()
    return fits


def _fit_shares(sizes: DataFrame, enough: int) -> DataFrame:
    """Rows (own_group, fit_group, share): what its own fit, its language's and that of all texts count for each group.

    The share of a group's own fit grows with its texts and is whole from
    ``enough`` on. The rest goes to its language in the same way, then to all texts.
    """
    languages = sizes.groupBy("own_lang").agg(F.sum("count").alias("in_lang"))
    own, lang = (F.least(F.col(n) / enough, F.lit(1.0)) for n in ("count", "in_lang"))
    parts = [("own_group", own), ("own_lang", (1 - own) * lang), (F.lit("all texts"), (1 - own) * (1 - lang))]
    shares = F.array(*[F.struct((F.col(g) if isinstance(g, str) else g).alias("fit_group"), share.alias("share")) for g, share in parts])
    return sizes.join(languages, "own_lang").select("own_group", F.inline(shares))


def _blended(fits: DataFrame, shares: DataFrame) -> DataFrame:
    """Factored fit of each own_group (as fit_group) between its fits, by their shares.

    Centres and slopes between features are averaged, spreads by their logarithms:
    a plain average of covariances would let a small share of a wide fit prevail.
    """
    p = range(len(FEATURES))
    pairs = [(i, j) for i in p for j in range(i)]

    def average(value: Column) -> Column:
        return F.sum(F.col("share") * value)

    mixed = shares.where("share > 0").join(fits, "fit_group").groupBy(F.col("own_group").alias("fit_group")).agg(
        *[average(F.col(f"m{i}")).alias(f"m{i}") for i in p],
        *[F.exp(average(F.log(f"l{i}{i}"))).alias(f"l{i}{i}") for i in p],
        *[average(F.col(f"l{i}{j}") * F.col(f"r{j}")).alias(f"s{i}{j}") for i, j in pairs],
    )
    slopes = {f"l{i}{j}": F.col(f"s{i}{j}") * F.col(f"l{j}{j}") for i, j in pairs}
    return mixed.withColumns(slopes | {f"r{i}": 1 / F.col(f"l{i}{i}") for i in p}).drop(*[f"s{i}{j}" for i, j in pairs])


def judge_quality(
    docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, farthest: float = 35.0, smallest_group: int = 50
) -> DataFrame:
    """One row per row of ``docs``: doc_id, the statistics, base_failed, distance and kept.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in repeated three-word windows. Other texts are
    kept unless their squared distance from the centre of their (lang, source)
    group exceeds ``farthest``. Groups of under ``smallest_group`` such texts
    borrow from the estimate of their language, and small languages from that of
    all texts, in proportion to what they lack. Null lang and source are values
    of their own; null and empty texts have no words and fail; other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "text-statistics")
    own_lang = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    named = docs.select(F.col("doc_id").cast("long"), "text", F.to_json(F.struct(*GROUP)).alias("own_group"), own_lang.alias("own_lang"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    text_statistics(named).drop("text").withColumn("base_failed", failed).write.parquet(path)
    measured = spark.read.parquet(path)

    passed = measured.where("NOT base_failed").withColumns(_features())
    shares = _fit_shares(passed.groupBy("own_group", "own_lang").count(), smallest_group).checkpoint()
    # A fit that any group borrows from covers all texts of its language, or all texts.
    needed = shares.where("share > 0").select("fit_group").distinct()
    members = shares.select("own_group", "fit_group").join(needed, "fit_group", "left_semi").checkpoint()
    fits = fit_groups(passed.join(broadcast_if_small(members, MANY_GROUPS), "own_group"))
    judged = _squared_distance(passed.withColumn("fit_group", F.col("own_group")), _blended(fits, shares).checkpoint())
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "distance", (F.col("distance") <= farthest).alias("kept")).unionByName(
        measured.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )


def keep_good_quality(docs: DataFrame, **rules: float) -> DataFrame:
    """The rows of ``docs``, all columns included, that ``judge_quality`` keeps. Rows sharing a doc_id go or stay together."""
    rejected = judge_quality(docs, **rules).where("NOT kept").select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected"]), "left_anti")
