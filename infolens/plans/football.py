"""Footballer jobs: the player table, nationality matching and per-country statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.functions import normalise as N
from infolens.operators.broadcast import checked_broadcast
from infolens.operators.matching import (best_candidate, nearest_by_prefix, nearest_of_all,
                                         prefix_candidates)
from infolens.plans.entities import extract_entities

FOOTBALLER = "Infobox Footballeur"

# Output column -> infobox field label for the player table.
PLAYER_LABELS = {
    "team": "Équipe",
    "position": "Poste",
    "country": "Nationalité",
    "taille": "Taille",
    "pied_fort": "Pied fort",
    "death": "Décès",
}

KEPT_FEET = ["left", "right", "both"]


def _player_fields(articles: DataFrame) -> DataFrame:
    return extract_entities(articles, FOOTBALLER, PLAYER_LABELS)


def footballers(articles: DataFrame) -> DataFrame:
    """One typed row per player article row."""
    return _player_fields(articles).select(
        "id", "name", "team", "position", "country",
        N.person_height("taille").alias("height"),
        N.foot("pied_fort").alias("foot"),
        "death",
        F.col("death").isNull().alias("is_alive"),
    )


def person_heights(articles: DataFrame) -> DataFrame:
    return _player_fields(articles).select("id", "taille", N.person_height("taille").alias("height"))


def feet(articles: DataFrame) -> DataFrame:
    return _player_fields(articles).select("id", "pied_fort", N.foot("pied_fort").alias("foot"))


def nationality_token(country: str | Column = "country") -> Column:
    """Nationality up to its first ASCII space."""
    c = F.col(country) if isinstance(country, str) else country
    return F.substring_index(c, " ", 1)


def nationality_matches(players: DataFrame, countries: DataFrame, prefix: int = 4,
                        max_distance: int | None = None) -> DataFrame:
    """Each distinct nationality token with its nearest country (prefix block,
    then edit distance, ties to the smaller French name)."""
    tokens = players.select(nationality_token("country").alias("nationality"))
    matched = nearest_by_prefix(tokens, "nationality", countries, "french",
                                prefix=prefix, carry=["english"], max_distance=max_distance)
    return matched.select("nationality", F.col("french").alias("country_fr"),
                          F.col("english").alias("country_en"), "distance")


def unmatched_nationalities(players: DataFrame, countries: DataFrame, prefix: int = 4) -> DataFrame:
    """Nationality tokens that :func:`nationality_matches` leaves out, with their player rows and
    the nearest country name at any distance; most players first."""
    tokens = (players.select(nationality_token("country").alias("nationality")).where("nationality IS NOT NULL")
              .groupBy("nationality").agg(F.count(F.lit(1)).alias("n_players")))
    known = countries.where("french IS NOT NULL").select(F.substring("french", 1, prefix).alias("_start")).distinct()
    lone = (tokens.withColumn("_start", F.substring("nationality", 1, prefix))
            .join(checked_broadcast(known), "_start", "left_anti").drop("_start"))
    return (nearest_of_all(lone, "nationality", countries, "french", ["english"])
            .select("nationality", "n_players", F.col("french").alias("country_fr"),
                    F.col("english").alias("country_en"), "distance")
            .orderBy(F.desc("n_players"), "nationality"))


def _group_partials(players: DataFrame) -> DataFrame:
    """Per (token, foot): player count, count and exact sum of heights.

    Aggregating before the match means the join sees one row per distinct
    (token, foot), however many players there are. Heights have two
    decimals, so a decimal sum is exact and order-independent.
    """
    return (players.select(nationality_token("country").alias("nationality"), "foot", "height")
            .where(F.col("nationality").isNotNull())
            .groupBy("nationality", "foot")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("height").alias("n_height"),
                 F.sum(F.col("height").cast("decimal(12,2)")).alias("sum_height")))


def _matched_partials(players: DataFrame, countries: DataFrame, prefix: int = 4,
                      max_distance: int | None = None) -> DataFrame:
    """:func:`_group_partials` with the English name of the matched country, ``country_en``.

    The partials themselves are matched: one corpus scan, and the per-group pick keeps
    their partitioning (no further shuffle)."""
    group = ["nationality", "foot", "n", "n_height", "sum_height"]
    cands = prefix_candidates(_group_partials(players), "nationality", countries, "french", prefix=prefix,
                              carry=["english"], max_distance=max_distance)
    return (cands.groupBy(*group).agg(best_candidate(["english"]).alias("_best"))
            .select(*group, F.col("_best._carry_english").alias("country_en")))


def players_by_country(players: DataFrame, countries: DataFrame) -> DataFrame:
    """Players of any foot and the mean of their known heights, per matched country."""
    return _matched_partials(players, countries).groupBy(F.col("country_en").alias("country")).agg(
        F.sum("n").alias("n_players"),
        F.try_divide(F.sum("sum_height").cast("double"), F.sum("n_height")).alias("avg_height"))


def footballer_stats(players: DataFrame, countries: DataFrame, weight: str = "heights",
                     prefix: int = 4, max_distance: int | None = None) -> DataFrame:
    """Players and mean height per (English country name, foot).

    ``prefix`` and ``max_distance`` tune the match (see
    :func:`infolens.operators.matching.prefix_candidates`).
    ``weight="heights"`` averages over players with a height. ``weight="rows"``
    weights each (token, foot) group's mean by all its players, heights or
    not, the way the report's table was first computed.
    """
    joined = _matched_partials(players, countries, prefix, max_distance)
    if weight == "heights":
        avg = F.try_divide(F.sum("sum_height").cast("double"), F.sum("n_height"))
    elif weight == "rows":
        group_mean = F.try_divide(F.col("sum_height").cast("double"), F.col("n_height"))
        avg = F.try_divide(F.sum(F.col("n") * group_mean), F.sum("n").cast("double"))
    else:
        raise ValueError("weight must be 'heights' or 'rows'")
    return (joined.groupBy(F.col("country_en").alias("country_ref"), "foot")
            .agg(F.sum("n").alias("n_players"), avg.alias("avg_height"))
            .where(F.col("foot").isin(KEPT_FEET) | F.col("foot").isNull())
            .orderBy("country_ref", F.asc_nulls_first("foot")))
