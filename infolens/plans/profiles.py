"""Country profiles: footballers, films and skyscrapers side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.operators.broadcast import checked_broadcast
from infolens.plans.football import players_by_country


def films_by_country(film_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Films and their mean duration per English country name. A film belongs to every country
    that has its country text as a French name; film rows are summed up before they meet."""
    per_text = film_rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_m").alias("minutes"))
    names = countries.select(F.col("french").alias("country"), "english").distinct()
    return (per_text.join(checked_broadcast(names), "country").groupBy(F.col("english").alias("country"))
            .agg(F.sum("n").alias("n_films"), (F.sum("minutes") / F.sum("n")).alias("avg_duration")))


def country_profiles(players: DataFrame, film_rows: DataFrame, building_stats: DataFrame,
                     countries: DataFrame) -> DataFrame:
    """One row per English country name, also for countries that no article concerns: their
    counts are 0 and their other figures NULL."""
    buildings = building_stats.select("country", "n_skyscrapers", F.col("max_height").alias("max_building_height"))
    joined = countries.select(F.col("english").alias("country")).distinct()
    for part in (players_by_country(players, countries), films_by_country(film_rows, countries), buildings):
        joined = joined.join(part, "country", "left")
    return joined.select("country", *[
        F.coalesce(c, F.lit(0)).alias(c) if c.startswith("n_") else F.col(c) for c in joined.columns[1:]])
