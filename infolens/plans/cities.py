"""Commune jobs: raw infobox fields, the typed city table and per-rule views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infolens.functions import normalise as N
from infolens.functions.infobox import attributes, with_typed_parts
from infolens.operators.broadcast import checked_broadcast
from infolens.plans.corpus import COMMUNE, of_type
from infolens.session import checkpoint_root

# Output column -> infobox field label of the commune fields the city table parses.
CITY_LABELS = {
    "code_postal": "Code postal",
    "population_str": "Population municipale",
    "density_str": "Densité",
    "coords_str": "Coordonnées",
    "superficy_str": "Superficie",
    "maire_mandat": "Maire Mandat",
}

CITY_COLUMNS = ["id", "name", "mayor", "postal_code", "population", "density_km2",
                "lat", "lon", "area_km2"]


def _raw_fields(articles: DataFrame) -> DataFrame:
    return articles.select(F.col("identifier").alias("id"), "name",
                           *attributes(CITY_LABELS, "infoboxes"))


def raw_city_fields(articles: DataFrame) -> DataFrame:
    """Raw text of the commune fields, one row per commune article row."""
    return _raw_fields(of_type(articles, COMMUNE))


def parse_city_fields(raw: DataFrame) -> DataFrame:
    """Typed city columns from the raw field texts (one projection, no shuffle)."""
    mandate = N.mandate("maire_mandat")
    coords = N.coordinates("coords_str")
    return raw.select(
        "id", "name",
        mandate.getField("mayor").alias("mayor"),
        N.postal_code("code_postal").alias("postal_code"),
        N.population("population_str").alias("population"),
        N.density("density_str").alias("density_km2"),
        coords.getField("lat").alias("lat"),
        coords.getField("lon").alias("lon"),
        N.area("superficy_str").alias("area_km2"),
    )


def city_stats(articles: DataFrame) -> DataFrame:
    """The typed commune table."""
    return parse_city_fields(raw_city_fields(articles))


def city_stats_for_ids(articles: DataFrame, requested: DataFrame) -> DataFrame:
    """City columns for a kept list of ``(id, name)``; listed ids without an
    article keep one row of NULLs.

    The list is deduplicated first. The corpus is read once: a semi-join with the distinct ids
    cuts it down, and the parsed hits, a small part of it, are checkpointed. They then
    meet the listed names, and tell which ids have no article. The lists are broadcast after a
    size check, so the corpus is never shuffled, and an id repeated across many
    article rows fans out where those rows are read instead of in one task.
    """
    checkpoint_root(articles.sparkSession)
    pairs = requested.select("id", F.col("name").alias("listed_name")).distinct()
    ids = pairs.select("id").distinct()
    hits = articles.join(checked_broadcast(ids), articles["identifier"] == ids["id"], "left_semi")
    parsed = (parse_city_fields(_raw_fields(with_typed_parts(hits)))
              .withColumnRenamed("id", "article_id").checkpoint())
    matched = parsed.join(checked_broadcast(pairs), parsed["article_id"] == pairs["id"], "inner")
    found = parsed.select(F.col("article_id").alias("id")).distinct()
    missing = pairs.join(found, "id", "left_anti").select(
        "id", *[F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in CITY_COLUMNS[1:]])
    return matched.select(*CITY_COLUMNS).unionByName(missing)


def first_rows(cities: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` city rows by id, then every other column, NULLs first
    (a top-k, not a global sort)."""
    return cities.orderBy(*[F.asc_nulls_first(c) for c in CITY_COLUMNS]).limit(n)


# Per-rule views: the raw field next to its parsed value.

def postal_codes(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    return raw.select("id", "code_postal", N.postal_code("code_postal").alias("postal_code"))


def populations(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    return raw.select("id", "population_str",
                      N.population("population_str").alias("population"),
                      N.census_year("population_str").alias("year"))


def densities(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    return raw.select("id", "density_str", N.density("density_str").alias("density_km2"))


def areas(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    return raw.select("id", "superficy_str", N.area("superficy_str").alias("area_km2"))


def mandates(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    m = N.mandate("maire_mandat")
    return raw.select("id", "maire_mandat", m.getField("mayor").alias("mayor"),
                      m.getField("start_year").alias("start_year"),
                      m.getField("end_year").alias("end_year"))


def coordinates(articles: DataFrame) -> DataFrame:
    raw = raw_city_fields(articles)
    c = N.coordinates("coords_str")
    return raw.select("id", "coords_str", c.getField("lat").alias("lat"),
                      c.getField("lon").alias("lon"))


def density_consistency(cities: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Communes whose stated density disagrees with population / area by more
    than ``tolerance`` (relative), with the computed density and the gap.
    Rows missing any of the three values are not judged."""
    computed = F.try_divide(F.col("population").cast("double"), F.col("area_km2"))
    gap = F.abs(F.try_divide(computed - F.col("density_km2"), F.col("density_km2")))
    judged = cities.select("id", "name", "population", "area_km2", "density_km2",
                           computed.alias("computed_density"), gap.alias("relative_gap"))
    return judged.where(F.col("relative_gap") > tolerance)


DEPARTMENT_LABEL = "Département"


def department_stats(articles: DataFrame) -> DataFrame:
    """Communes, population, area and density per department, each commune counted once.

    Of an article's rows the latest counts, then the one with the largest population, area and
    department. Rows are parsed first, so only a few numbers per article are shuffled. Areas are
    added as decimals: sums of doubles would depend on the order in which tasks finish.
    """
    labels = {**{c: CITY_LABELS[c] for c in ("population_str", "superficy_str")}, "department": DEPARTMENT_LABEL}
    rows = of_type(articles, COMMUNE).select("identifier", "date_modified", *attributes(labels, "infoboxes"))
    revision = F.struct("date_modified", N.population("population_str").alias("population"),
                        N.area("superficy_str").alias("area_km2"), "department")
    communes = rows.groupBy("identifier").agg(F.max(revision).alias("r")).select("r.*")
    area = F.col("area_km2").cast("decimal(28, 10)")
    people = F.col("population").cast("long")
    both = people.isNotNull() & area.isNotNull()
    sums = communes.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_communes"), F.sum(people).alias("population"),
        F.sum(area).cast("double").alias("area_km2"),
        F.sum(F.when(both, people)).alias("_people"), F.sum(F.when(both, area)).cast("double").alias("_area"))
    density = F.when(F.col("_area") != 0, F.col("_people") / F.col("_area"))
    return sums.select("department", "n_communes", "population", "area_km2", density.alias("density_km2"))
