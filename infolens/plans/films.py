"""Film jobs: the film table and duration summaries by genre and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.functions import normalise as N
from infolens.operators.summaries import duration_summary, exact_quantile
from infolens.plans.entities import extract_entities

FILM = "Infobox Cinéma (film)"

# Output column -> infobox field label for the film table.
FILM_LABELS = {"pays": "Pays de production", "genre_raw": "Genre", "duree": "Durée"}

# A continent name that the first-word rule leaves in place of a country.
EXCLUDED_COUNTRY = "Afrique"


def _film_fields(articles: DataFrame) -> DataFrame:
    return extract_entities(articles, FILM, FILM_LABELS)


def films(articles: DataFrame) -> DataFrame:
    """One row per film article row with a parseable duration."""
    return (_film_fields(articles)
            .select("id", F.col("name").alias("title"),
                    N.primary_country("pays").alias("country"),
                    N.primary_genre("genre_raw").alias("genre"),
                    N.film_duration("duree").alias("duration_m"))
            .where(F.col("duration_m").isNotNull()))


def durations(articles: DataFrame) -> DataFrame:
    return _film_fields(articles).select("id", "duree", N.film_duration("duree").alias("duration_m"))


def genres(articles: DataFrame) -> DataFrame:
    return _film_fields(articles).select("id", "genre_raw", N.primary_genre("genre_raw").alias("genre"))


def countries(articles: DataFrame) -> DataFrame:
    return _film_fields(articles).select("id", "pays", N.primary_country("pays").alias("country"))


def stats_by_genre(film_rows: DataFrame, exact: bool = False) -> DataFrame:
    """Count, quartiles (approximate unless ``exact``), extremes, mean and exact
    median per genre."""
    return film_rows.groupBy("genre").agg(
        *duration_summary("duration_m", with_mean=True, with_median=True, exact=exact))


def stats_by_country(film_rows: DataFrame, exact: bool = False) -> DataFrame:
    """Count, quartiles and extremes per first production country."""
    return film_rows.groupBy("country").agg(
        *duration_summary("duration_m", with_mean=False, exact=exact))


def stats_by_genre_country(film_rows: DataFrame, exact: bool = False) -> DataFrame:
    """The report's film table: per (genre, country), without unknown countries
    or the continent name, ordered by country then genre."""
    kept = film_rows.where(F.col("country").isNotNull() & (F.col("country") != EXCLUDED_COUNTRY))
    return (kept.groupBy("genre", "country")
            .agg(*duration_summary("duration_m", with_mean=True, exact=exact))
            .orderBy("country", "genre"))


def exact_quartiles_by_genre(film_rows: DataFrame) -> DataFrame:
    """Exact lower and upper quartiles (observed values) per genre."""
    return film_rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        exact_quantile("duration_m", 0.25).cast("int").alias("dur_q1"),
        exact_quantile("duration_m", 0.75).cast("int").alias("dur_q3"),
    )
