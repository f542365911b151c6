"""Relational building blocks: checked broadcast, range buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from infolens.operators.broadcast import checked_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        within = big.join(checked_broadcast(small, max_rows=10), "k")
        beyond = big.join(checked_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 10
        wide = small.withColumn("text", F.repeat(F.lit("x"), F.lit(100)))  # over 1,000 bytes in all
        for limit, fits in [(1000, False), (2000, True)]:
            assert ("BroadcastHashJoin" in _plan(big.join(checked_broadcast(wide, max_bytes=limit), "k"))) == fits
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_duration_summary_laws(spark):
    from infolens.operators.summaries import duration_summary
    df = spark.createDataFrame([(g, d) for g in range(5) for d in range(g, 50 + g * 7)], "g int, d int")
    for r in df.groupBy("g").agg(*duration_summary("d", with_median=True)).collect():
        assert r.min_duration <= r.dur_q1 <= r.median_duration <= r.dur_q3 <= r.max_duration
    assert df.select(F.countDistinct("g")).first()[0] == 5
