"""How many sessions are open at the same time.

Sessions become changes of a level: one up where a session starts, one down
where it ends. Changes are summed per second, seconds are put in order within
their minute, and only one row per minute is ordered over the whole log. A backend
that serves most sessions is thereby spread over all of its minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per backend and minute with an open session: the largest and the mean number open, and how many started.

    A session is open from its first second up to, not including, ``start_ts +
    session_length``. Rows with a null backend count the sessions of all backends.
    """
    start, end = F.col("start_ts"), F.col("start_ts") + F.col("session_length")
    edges = F.array(
        F.struct(start.alias("ts"), F.lit(1).alias("_change"), F.lit(1).alias("_started")),
        F.struct(end.alias("ts"), F.lit(-1).alias("_change"), F.lit(0).alias("_started")),
    )
    summed = [F.sum("_change").alias("_change"), F.sum("_started").alias("_started")]
    changes = sessions.select("backend", F.inline(edges)).groupBy("backend", "ts").agg(*summed)
    everywhere = changes.groupBy("ts").agg(*summed).withColumn("backend", F.lit(None).cast("string"))
    changes = changes.unionByName(everywhere).withColumn("minute_start", F.floor(F.col("ts") / MINUTE) * MINUTE)

    inside = Window.partitionBy("backend", "minute_start").orderBy("ts")
    steps = changes.withColumns(
        {
            "_level": F.sum("_change").over(inside),
            "_seconds": F.coalesce(F.lead("ts").over(inside), F.col("minute_start") + MINUTE) - F.col("ts"),
        }
    )
    minutes = steps.groupBy("backend", "minute_start").agg(
        F.sum("_change").alias("_net"),
        F.sum("_started").alias("started"),
        F.min("ts").alias("_first"),
        F.max("_level").alias("_top"),
        F.sum(F.col("_level") * F.col("_seconds")).alias("_open_seconds"),
    )
    by_minute = Window.partitionBy("backend").orderBy("minute_start")
    minutes = minutes.withColumns(
        {
            "_before": F.coalesce(F.sum("_net").over(by_minute.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_next": F.lead("minute_start").over(by_minute),
        }
    )

    highest = F.col("_before") + F.col("_top")
    changing = minutes.select(
        "backend",
        "minute_start",
        F.when(F.col("_first") > F.col("minute_start"), F.greatest(F.col("_before"), highest)).otherwise(highest).alias("peak_sessions"),
        (F.col("_before") + F.col("_open_seconds") / MINUTE).alias("avg_sessions"),
        "started",
    )
    # Minutes in which nothing starts or ends, while sessions stay open.
    after, following = F.col("_before") + F.col("_net"), F.col("minute_start") + MINUTE
    steady = minutes.where((after > 0) & (F.col("_next") > following)).select(
        "backend",
        F.explode(F.sequence(following, F.col("_next") - MINUTE, F.lit(MINUTE).cast("long"))).alias("minute_start"),
        after.alias("peak_sessions"),
        after.cast("double").alias("avg_sessions"),
        F.lit(0).cast("long").alias("started"),
    )
    return changing.where("peak_sessions > 0").unionByName(steady)
