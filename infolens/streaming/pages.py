"""What the change feed says about events and pages, kept up to date as messages arrive.

Each count or maximum is an ``update``-mode aggregate: a late or repeated message changes its own
key's row, however late it comes. Spark keeps one small row per key in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.operators.broadcast import checked_broadcast
from infolens.streaming import changes as CH

PLACE = ["arrived", "partition", "offset"]


def first_places(keyed: DataFrame) -> DataFrame:
    """Where each event's first message is: the least ``arrived``, then partition, then offset.

    State holds these three values per event, not the messages."""
    first = F.min(F.struct(*PLACE)).alias("first")
    return keyed.groupBy("event").agg(first).select("event", *[F.col(f"first.{c}").alias(c) for c in PLACE])


def first_messages(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """The messages at the places of :func:`first_places`, one of each, without the event key."""
    at = places.select(F.col("event").alias("_event"), *[F.col(c).alias(f"_{c}") for c in PLACE])
    same = [F.col("event") == F.col("_event")] + [F.col(c) == F.col(f"_{c}") for c in PLACE]
    return keyed.join(at, same, "left_semi").dropDuplicates(["event"]).drop("event")


def hourly_page_counts(messages: DataFrame) -> DataFrame:
    """Changes per hour, wiki and title."""
    return CH.hourly_page_hits(messages).groupBy("win_start", "wiki", "title").agg(
        F.count(F.lit(1)).alias("cnt"))


def most_changed(counts: DataFrame, limit: int = 10) -> DataFrame:
    """The pages with the most changes of each hour, ranked from 1; ties by wiki, then title.

    Spark cuts each task's rows to ``limit`` per hour before the shuffle."""
    order = Window.partitionBy("win_start").orderBy(F.desc("cnt"), "wiki", "title")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("win_start", "rank", "wiki", "title", "cnt"))


def last_changes(messages: DataFrame, wiki: str = "frwiki") -> DataFrame:
    """Time of the latest edit or creation of each article of a wiki, in epoch seconds."""
    return CH.page_edits(messages, wiki).groupBy("title").agg(F.max("timestamp").alias("last_changed"))


def outdated_pages(changed: DataFrame, articles: DataFrame) -> DataFrame:
    """Changed pages that the dump lacks or holds in an older state.

    Only ``name`` and ``date_modified`` of the dump are read. The changed titles go to every task that
    reads it if they are few. If not, both sides are shuffled, and Spark's runtime Bloom filter of
    the changed titles, on by default for large scans, drops most other articles before that.
    """
    wanted = checked_broadcast(changed.select(F.col("title").alias("name")))
    stored = (articles.select("name", "date_modified").join(wanted, "name", "left_semi")
              .groupBy(F.col("name").alias("title")).agg(F.max("date_modified").alias("stored_modified"),
                                                         F.lit(True).alias("in_dump")))
    older = F.col("last_changed") > F.unix_seconds("stored_modified")
    return (changed.join(stored, "title", "left").where(F.col("stored_modified").isNull() | older)
            .select("title", F.coalesce("in_dump", F.lit(False)).alias("in_dump"), "stored_modified",
                    "last_changed"))


def new_edits(keyed: DataFrame) -> DataFrame:
    """Each edit of :func:`infolens.streaming.changes.keyed_edits` once, in the micro-batch that
    first brings its event; of several messages there, the first that arrived counts.

    Rows of later batches change an event's state but are not put out again. All messages of an
    event are taken to say the same, so it does not matter which batch brings which.
    """
    first = F.min(F.struct(*PLACE, "edit")).alias("first")
    # In a stream this is the time of the micro-batch, the same when the batch is repeated.
    firsts = (keyed.withColumn("_read", F.current_timestamp())
              .groupBy("event").agg(first, F.min("_read").alias("_since")))
    return (firsts.where((F.col("_since") == F.current_timestamp()) & F.col("first.edit").isNotNull())
            .select(*[F.col(f"first.{c}").alias(c) for c in PLACE], "first.edit.*"))


def page_totals(edits: DataFrame) -> DataFrame:
    """Per page: its edits, the first and last of them, and the last one's user and length."""
    latest = F.max(F.struct("timestamp", *PLACE, "user", "length"))
    return edits.groupBy("wiki", "title").agg(
        F.count(F.lit(1)).alias("n_edits"), F.min("timestamp").alias("first_edited"),
        F.max("timestamp").alias("last_edited"), latest["user"].alias("last_user"), latest["length"].alias("length"))
