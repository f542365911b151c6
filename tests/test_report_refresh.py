"""All report tables in one run, unreadable infobox texts, and departments."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from infolens import jobs
from infolens.functions import normalise as N
from infolens.functions.infobox import attributes
from infolens.plans import cities, corpus, films, football, skyscrapers, unparsed
from infolens.sources import tables
from tests.conftest import articles_df, entity


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_tables_equal_their_jobs(spark, folder, tmp_path):
    report = {r[0]: tuple(r)[1:] for r in jobs.refresh_report_tables(spark, folder, str(tmp_path)).collect()}
    assert list(report) == list(jobs.REPORT_VIEWS)
    for name, job in jobs.REPORT_VIEWS.items():
        expected = job(spark, folder)
        written = tables.read_table(spark, str(tmp_path / name), expected.schema, "csv")
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
        counts = [r[jobs.COUNT_COLUMNS[name]] for r in expected.collect()]
        assert report[name] == (len(counts), sum(counts))


def test_dump_is_read_once(spark, folder, tmp_path, monkeypatch):
    read = []
    real = jobs.io.read_articles
    monkeypatch.setattr(jobs.io, "read_articles", lambda s, path, *a, **k: read.append(path) or real(s, path, *a, **k))
    jobs.refresh_report_tables(spark, folder, str(tmp_path))
    assert read == [os.path.join(folder, "articles.parquet")]


def test_disagreeing_counts_stop_the_run(spark, folder, tmp_path, monkeypatch):
    short = lambda s, d: jobs.creation_timeline(s, d).limit(1)
    monkeypatch.setitem(jobs.REPORT_VIEWS, "articles_dates", short)
    with pytest.raises(ValueError, match="articles_dates"):
        jobs.refresh_report_tables(spark, folder, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["articles_dates", "general_stats"]


def test_unparsed_values_are_those_without_a_result(spark, folder):
    rows = jobs.articles(spark, folder)
    expected: Counter = Counter()
    for type_name, label, table, text, result in [
            (corpus.COMMUNE, "Code postal", cities.postal_codes(rows), 1, 2),
            (corpus.COMMUNE, "Population municipale", cities.populations(rows), 1, 2),
            (corpus.COMMUNE, "Densité", cities.densities(rows), 1, 2),
            (corpus.COMMUNE, "Superficie", cities.areas(rows), 1, 2),
            (corpus.COMMUNE, "Coordonnées", cities.coordinates(rows), 1, 2),
            (corpus.COMMUNE, "Maire Mandat", cities.mandates(rows), 1, 2),
            (football.FOOTBALLER, "Taille", football.person_heights(rows), 1, 2),
            (films.FILM, "Durée", films.durations(rows), 1, 2),
            (skyscrapers.SKYSCRAPER, "Hauteur", skyscrapers.building_heights(rows), 1, 2)]:
        expected.update((type_name, label, r[text]) for r in table.collect()
                        if r[text] is not None and r[result] is None)
    got = [tuple(r) for r in jobs.unparsed_values(spark, folder).collect()]
    assert {r[:3]: r[3] for r in got} == expected and len(got) == len(expected)
    assert got == sorted(got, key=lambda r: (r[0], r[1], -r[3], r[2]))


def test_shapes_gather_texts_of_one_pattern(spark):
    values = [("12 pieds", 2), ("7 pieds", 1), ("environ 3 m", 9), ("?", 1)]
    df = spark.createDataFrame([("T", "L", *v) for v in values],
                               "infobox1_name string, label string, value string, n_articles long")
    got = [tuple(r)[2:] for r in unparsed.unparsed_shapes(df, limit=2).collect()]
    assert got == [("a 9 a", 9, 1, "environ 3 m", 1), ("9 a", 3, 2, "12 pieds", 2)]


def test_departments_equal_plain_python(spark, folder):
    rows = jobs.articles(spark, folder)
    labels = {"pop": "Population municipale", "area": "Superficie", "dep": "Département"}
    parsed = corpus.of_type(rows, corpus.COMMUNE).select("identifier", "date_modified", *attributes(labels)).select(
        "identifier", "date_modified", N.population("pop"), N.area("area"), F.col("dep")).collect()
    latest: dict = {}
    for identifier, *revision in parsed:
        key = tuple((v is not None, v) for v in revision)
        if identifier not in latest or key > latest[identifier]:
            latest[identifier] = key
    groups = defaultdict(list)
    for _, (_, people), (_, area), (_, department) in latest.values():
        groups[department].append((people, None if area is None else Fraction(str(area))))

    def total(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None

    got = {r.department: r for r in jobs.department_stats(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for department, communes in groups.items():
        r, area = got[department], total(a for _, a in communes)
        both = [(p, a) for p, a in communes if p is not None and a is not None]
        size = total(a for _, a in both)
        assert (r.n_communes, r.population) == (len(communes), total(p for p, _ in communes))
        assert r.area_km2 == (None if area is None else pytest.approx(float(area)))
        assert r.density_km2 == (pytest.approx(sum(p for p, _ in both) / float(size)) if size else None)


def test_repeated_communes_count_once(spark):
    def commune(people, area, day):
        row = entity(1, corpus.COMMUNE, {"Population municipale": people, "Superficie": area, "Département": "Ain"})
        return {**row, "date_modified": day and dt.datetime(2024, 1, day)}

    rows = [commune("9 hab. (2017)", "4 km2", None), commune("5 hab. (2017)", "2 km2", 2),
            commune("7 hab. (2017)", None, 2), commune("7 hab. (2017)", "0 km2", 2), commune("8 hab. (2017)", "1 km2", 1)]
    got = cities.department_stats(articles_df(spark, rows + rows)).collect()
    assert [tuple(r) for r in got] == [("Ain", 1, 7, 0.0, None)]


def test_staged_summary_equals_the_dumps(spark, folder):
    columns = ["genre", "n_movies", "max_duration", "min_duration", "avg_duration", "median_duration"]
    both = [job(spark, folder).select(*columns).collect()
            for job in (jobs.film_stats_by_genre_staged, jobs.film_stats_by_genre)]
    assert sorted(both[0]) == sorted(both[1])
