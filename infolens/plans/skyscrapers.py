"""Skyscraper jobs: buildings with English country names, and height statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.functions import normalise as N
from infolens.operators.matching import translate
from infolens.plans.entities import extract_entities

SKYSCRAPER = "Infobox Gratte-ciel"

BUILDING_LABELS = {"pays": "Pays", "hauteur": "Hauteur"}


def _building_fields(articles: DataFrame) -> DataFrame:
    return extract_entities(articles, SKYSCRAPER, BUILDING_LABELS)


def building_heights(articles: DataFrame) -> DataFrame:
    return _building_fields(articles).select(
        "id", "hauteur", N.building_height("hauteur").alias("height"))


def buildings(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Buildings whose country is a French name of the reference, in English."""
    rows = _building_fields(articles).select(
        "id", "name", "pays", N.building_height("hauteur").alias("height"))
    return translate(rows, "pays", countries, "french", "english", "country").select(
        "id", "name", "country", "height")


def skyscraper_stats(building_rows: DataFrame) -> DataFrame:
    """Buildings (with or without a height) and height extremes and mean per country."""
    return (building_rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_skyscrapers"),
        F.max("height").alias("max_height"),
        F.min("height").alias("min_height"),
        F.avg("height").alias("avg_height"))
        .orderBy("country"))
