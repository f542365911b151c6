"""Event-time counts of change events.

Windows are tumbling and aligned to the epoch; bounds are reported in epoch
milliseconds. The watermark trails the largest event time seen by ``delay``;
in append mode a window is written once, when the watermark passes its end,
and Spark keeps one counter per (window, wiki) in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.operators.buckets import find_bucket
from infolens.streaming.changes import server_labels

EXCLUDED_SERVER_LABEL = "commons"


def window_counts(event_rows: DataFrame, size: str = "3 seconds", delay: str = "1 second",
                  wikis: list[str] | None = None) -> DataFrame:
    """Events per (tumbling window, wiki); NULL wiki is its own group.

    With ``wikis``, only those wikis are reported while the watermark still
    follows every valid event. A plain filter would be pushed below the
    watermark (it does not reference the event time) and so change it;
    instead other wikis share one counter per window, and the selection is a
    filter on an aggregate, which stays after the aggregation.
    """
    watermarked = event_rows.withWatermark("event_time", delay)
    win = F.window("event_time", size)
    if wikis:
        selected = F.coalesce(F.col("wiki").isin(wikis), F.lit(False))
        counts = (watermarked.groupBy(win.alias("window"), F.when(selected, F.col("wiki")).alias("wiki"))
                  .agg(F.count(F.lit(1)).alias("cnt"), F.max(selected).alias("_selected"))
                  .where(F.col("_selected")))
    else:
        counts = (watermarked.groupBy(win.alias("window"), "wiki")
                  .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(
        F.unix_millis(F.col("window.start")).alias("win_start"),
        F.unix_millis(F.col("window.end")).alias("win_end"),
        "wiki", "cnt")


def window_log_lines(counts: DataFrame, size_label: str = "3s") -> DataFrame:
    """``Window <start ms>+3s for <wiki>: <count>`` per window row."""
    line = F.concat(F.lit("Window "), F.col("win_start").cast("string"),
                    F.lit(f"+{size_label} for "), F.coalesce(F.col("wiki"), F.lit("None")),
                    F.lit(": "), F.col("cnt").cast("string"))
    return counts.select(line.alias("line"))


def edits_by_subdomain(messages: DataFrame) -> DataFrame:
    """Running count of messages per first label of the server name, without
    the media commons and unknown servers (``update`` output mode)."""
    labels = server_labels(messages).where(
        F.col("label").isNotNull() & (F.col("label") != EXCLUDED_SERVER_LABEL))
    return labels.groupBy(F.col("label").alias("country")).agg(F.count(F.lit(1)).alias("n"))


def late_events(event_rows: DataFrame, size_seconds: int = 3, delay_seconds: int = 1,
                buckets: int | None = None) -> DataFrame:
    """Events that a windowed count drops if each event moves its watermark at once.

    Spark moves the watermark between micro-batches, so a real run drops fewer.

    Events are taken in arrival order (``arrived``, then partition, offset).
    An event is late when the largest event time among events that arrived
    before it, minus ``delay``, has reached its window's end.

    The running maximum is computed in two levels so no task sees the whole
    feed, however bursty the arrivals. Arrival times are cut into ``buckets``
    of about equal size at approximate quantiles (``buckets - 1`` cut points
    come back to the driver); the maximum runs within each bucket, and the
    maxima of all earlier buckets (one row per bucket, a bounded broadcast)
    are added. The bucket is a pure function of the arrival time, so both
    uses of the events agree on it. Reading the events twice, callers should
    pass a materialised (checkpointed) input.
    """
    spark = event_rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["arrived", "partition", "offset"]
    rows = (event_rows.where(F.col("event_time").isNotNull())
            .select(*order, "wiki", "timestamp", F.unix_millis("event_time").alias("_t"),
                    F.unix_micros("arrived").alias("_a")))
    cuts = sorted(set(rows.approxQuantile("_a", [i / n for i in range(1, n)], min(0.001, 0.1 / n)))) if n > 1 else []
    rows = rows.withColumn("_bucket", find_bucket(F.col("_a"), [float(c) for c in cuts])).checkpoint()
    within = (Window.partitionBy("_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = rows.withColumn("_max_in_bucket", F.max("_t").over(within))
    bucket_max = rows.groupBy("_bucket").agg(F.max("_t").alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("_bucket", F.max("_bucket_max").over(before).alias("_max_before"))
    size_ms = size_seconds * 1000
    win_start = F.floor(F.col("_t") / size_ms) * size_ms
    seen = F.greatest(F.col("_max_in_bucket"), F.col("_max_before"))
    out = (ranked.join(F.broadcast(prefix), "_bucket")
           .withColumn("win_start", win_start.cast("bigint"))
           .withColumn("watermark_ms", seen - delay_seconds * 1000))
    late = out.where(F.col("win_start") + size_ms <= F.col("watermark_ms"))
    return late.select("partition", "offset", "arrived", "wiki", "timestamp", "win_start",
                       (F.col("win_start") + size_ms).alias("win_end"), "watermark_ms")


def bot_share(event_rows: DataFrame) -> DataFrame:
    """Per wiki: change events, events by bots and the bots' share in percent."""
    return (event_rows.groupBy("wiki")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("is_bot"), 1)).alias("n_bot"))
            .withColumn("bot_pct", F.round(100.0 * F.col("n_bot") / F.col("n_events"), 3))
            .orderBy(F.desc("n_events"), F.asc_nulls_first("wiki")))
