"""Report queries over the batch results: selectors, top-n cuts, shares and totals.

Every input here is a small summary table, so the top-n sets are bounded by
their ``limit`` and joining against them is a broadcast of at most a few
hundred rows. Patterns are SQL ``LIKE`` patterns where ``%`` means all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTALS_LABEL = "Selected countries"
TOP_GENRES_CAP = 10


def headline_stats(stats: DataFrame) -> DataFrame:
    return stats.select("n_articles", "total_char", "avg_char_per_article")


def dated_quarters(timeline: DataFrame) -> DataFrame:
    """The creation timeline without the undated bucket."""
    return (timeline.where(F.col("q_created").isNotNull() & (F.length("q_created") > 0))
            .orderBy("q_created"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def right_foot_share(stats: DataFrame) -> DataFrame:
    """Percent right-footed among left and right per country; NULL if either is missing."""
    lr = stats.where(F.col("foot").isin("left", "right"))
    right = F.sum(F.when(F.col("foot") == "right", F.col("n_players")))
    left = F.sum(F.when(F.col("foot") == "left", F.col("n_players")))
    return (lr.groupBy("country_ref")
            .agg(F.try_divide(100.0 * right, (right + left).cast("double")).alias("pct_right"))
            .orderBy("country_ref"))


def football_selection(stats: DataFrame, country: str = "%", foot: str | None = "%",
                       limit: int = 5) -> DataFrame:
    """Largest footballer cells matching both patterns, with their right-foot share."""
    share = right_foot_share(stats)
    rows = stats.where(F.col("country_ref").like(country))
    if foot is not None:
        rows = rows.where(F.col("foot").like(foot))
    joined = rows.join(F.broadcast(share), "country_ref", "left")
    return (joined.select("country_ref", "foot", "n_players", "avg_height", "pct_right")
            .orderBy(F.desc("n_players"), F.asc_nulls_first("foot"), "country_ref")
            .limit(limit))


def total(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the sum of ``col`` (NULL over no rows)."""
    return df.agg(F.sum(col).cast("bigint").alias(alias or col))


def top_by_sum(df: DataFrame, key: str, measure: str, limit: int) -> DataFrame:
    """Keys with the largest summed measure, ties by key."""
    return (df.groupBy(key).agg(F.sum(measure).cast("bigint").alias(measure))
            .orderBy(F.desc(measure), F.asc_nulls_first(key)).limit(limit))


def top_genres(film_table: DataFrame, limit: int = 5) -> DataFrame:
    """Genres with the most films: the top ten, cut to ``limit``."""
    return top_by_sum(film_table, "genre", "n_movies", min(TOP_GENRES_CAP, limit))


def top_countries(film_table: DataFrame, limit: int = 5) -> DataFrame:
    return top_by_sum(film_table, "country", "n_movies", limit)


def genre_country_cells(film_table: DataFrame, genre: str = "%", genre_limit: int = 5,
                        country_limit: int = 5) -> DataFrame:
    """Film-table cells in the top genres and top countries whose genre matches."""
    genres = top_genres(film_table, genre_limit).select("genre")
    countries_ = top_countries(film_table, country_limit).select("country")
    cells = (film_table.where(F.col("genre").like(genre))
             .join(F.broadcast(genres), "genre", "left_semi")
             .join(F.broadcast(countries_), "country", "left_semi"))
    return cells.select("genre", "country", "avg_duration", "n_movies")


def capitalise_first(col: str):
    c = F.col(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, F.length(c)))


def genre_boxplot(genre_stats: DataFrame, film_table: DataFrame, limit: int = 5) -> DataFrame:
    """Duration summaries of the top genres, capitalised, by median descending."""
    genres = top_genres(film_table, limit).select("genre")
    rows = genre_stats.join(F.broadcast(genres), "genre", "left_semi")
    return (rows.select(capitalise_first("genre").alias("genre"), "n_movies", "dur_q1", "dur_q3",
                        "max_duration", "min_duration", "avg_duration", "median_duration")
            .orderBy(F.desc("median_duration"), "genre"))


def top_skyscraper_countries(stats: DataFrame, limit: int = 5) -> DataFrame:
    return top_by_sum(stats, "country", "n_skyscrapers", limit)


def top_skyscraper_rows(stats: DataFrame, limit: int = 5) -> DataFrame:
    """Full statistics rows of the top countries, largest first."""
    top = top_skyscraper_countries(stats, limit).select("country")
    return (stats.join(F.broadcast(top), "country", "left_semi")
            .orderBy(F.desc("n_skyscrapers"), "country"))


def search_with_totals(rows: DataFrame, text: str = "") -> DataFrame:
    """Rows whose country contains ``text`` (any case), then a totals row.

    The totals row sums the counts and takes the plain mean of each height
    column over the shown rows.
    """
    detail = rows.where(F.lower(F.col("country")).contains(text.lower())) if text else rows
    detail = detail.select("country", "n_skyscrapers", "max_height", "min_height", "avg_height")
    totals = detail.agg(
        F.lit(TOTALS_LABEL).alias("country"),
        F.sum("n_skyscrapers").cast("bigint").alias("n_skyscrapers"),
        F.avg("max_height").alias("max_height"),
        F.avg("min_height").alias("min_height"),
        F.avg("avg_height").alias("avg_height"),
    )
    ordered = (detail.withColumn("_is_total", F.lit(0))
               .unionByName(totals.withColumn("_is_total", F.lit(1))))
    return (ordered.orderBy("_is_total", F.desc("n_skyscrapers"), "country")
            .drop("_is_total"))
