"""Physical plans: no Python evaluation, no cartesian products, narrow scans."""

from __future__ import annotations

import os

import pytest

from infolens import jobs

BATCH_JOBS = [
    "infobox_counts", "corpus_stats", "creation_timeline", "city_index", "raw_city_fields",
    "infobox_label_coverage", "city_stats", "city_stats_for_listed_ids", "city_stats_extract",
    "films", "film_stats_by_genre", "film_stats_by_genre_country", "film_duration_quartiles_exact",
    "movies_by_genre_country", "boxplot_films_by_genre", "footballers", "nationality_country_match",
    "footballer_stats", "football_selected_data", "skyscraper_buildings", "skyscraper_stats",
    "skyscraper_search_with_totals", "late_change_events",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian_product(spark, folder, name):
    plan = physical_plan(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


@pytest.mark.parametrize("name", ["city_stats", "raw_city_fields", "footballers", "films",
                                  "normalise_coordinates"])
def test_entity_extraction_does_not_shuffle(spark, folder, name):
    plan = physical_plan(getattr(jobs, name)(spark, folder))
    assert "Exchange" not in plan


def test_scans_read_only_needed_nested_fields(spark, folder):
    plan = physical_plan(jobs.infobox_counts(spark, folder))
    assert "ReadSchema: struct<infoboxes:array<struct<name:string>>>" in plan
    plan = physical_plan(jobs.corpus_stats(spark, folder))
    assert "ReadSchema: struct<version:struct<number_of_characters:int>>" in plan


def test_footballer_stats_scans_the_corpus_once(spark, folder):
    plan = physical_plan(jobs.footballer_stats(spark, folder))
    assert plan.count("articles.parquet") == 1


def test_listed_ids_read_the_corpus_once(spark, folder):
    """The only scan feeds a checkpoint; what follows works on that."""
    plan = physical_plan(jobs.city_stats_for_listed_ids(spark, folder))
    assert "articles.parquet" not in plan
