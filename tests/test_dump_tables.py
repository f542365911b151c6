"""Infobox facts, nearest names and country profiles. Articles and countries are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from infolens import jobs, schemas
from infolens.operators import matching
from infolens.plans import facts
from tests.conftest import article, articles_df, entity, field, infobox, section
from tests.test_football import levenshtein


def test_facts_number_their_places_and_are_stored_by_type(spark, tmp_path):
    long_name = "Infobox / très longue " * 30
    rows = [
        article(1, "A", [infobox("T", [section([field("x", "1"), None, field(None, "")], "s"), None,
                                       section([field("x", None)])]),
                         None, infobox(long_name, [section([field("y", " 2 ")])])]),
        article(1, "A", [infobox(None, [section([field("z", "3")])]), infobox("", [section([field("z", "4")])])]),
        article(2, "none"), article(3, "empty", []), article(4, "bare", [infobox("T", None), infobox("T", [section(None)])]),
    ]
    path = str(tmp_path / "facts")
    for _ in range(2):  # a rerun overwrites
        facts.write_facts(articles_df(spark, rows), path)
    got = {tuple(r) for r in facts.read_facts(spark, path).collect()}
    first = {(1, "A", 1, "T", 1, "s", 1, "x", "1"), (1, "A", 1, "T", 1, "s", 3, None, ""),
             (1, "A", 1, "T", 3, None, 1, "x", None)}
    assert got == first | {(1, "A", 3, long_name, 1, None, 1, "y", " 2 "), (1, "A", 1, None, 1, None, 1, "z", "3"),
                           (1, "A", 2, "", 1, None, 1, "z", "4")}
    of_type = facts.read_facts(spark, path, "T")
    assert {tuple(r) for r in of_type.collect()} == first
    assert "PartitionFilters: [isnotnull(infobox_key" in of_type._jdf.queryExecution().toString()
    assert len(os.listdir(path)) >= 4


@pytest.mark.parametrize("block", [3, 256])
def test_nearest_name_at_any_distance(spark, monkeypatch, block):
    monkeypatch.setattr(matching, "NAMES_PER_BLOCK", block)
    rng = random.Random(block)
    word = lambda: "".join(rng.choice("aAbé") for _ in range(rng.randint(0, 6)))
    names = [(word(), word()) for _ in range(40)]
    keys = sorted({word() for _ in range(60)})
    got = matching.nearest_of_all(spark.createDataFrame([(k,) for k in keys], "k string"), "k",
                                  spark.createDataFrame([*names, (None, "x")], "fr string, en string"), "fr", ["en"])
    expected = []
    for k in keys:
        distance, fr, en = min((levenshtein(k.lower(), fr.lower()), fr, en) for fr, en in names)
        expected.append((k, fr, en, distance))
    assert sorted(map(tuple, got.collect())) == expected


def data_folder(spark, path, rows, country_rows):
    articles_df(spark, rows).write.parquet(f"{path}/articles.parquet")
    spark.createDataFrame(country_rows, schemas.COUNTRY).write.parquet(f"{path}/countries.parquet")
    return str(path)


def player(i, nationality, height=None):
    return entity(i, "Infobox Footballeur", {"Nationalité": nationality, "Taille": height})


def test_unmatched_nationalities(spark, tmp_path):
    rows = [player(1, "karbien de souche"), player(2, "karbien"), player(3, "Karbien"), player(4, None), player(5, "")]
    known = [("K", "Karbia", "Karbie"), ("L", "Karbin", "Karbin"), ("M", "Mo", "Mo")]
    got = jobs.unmatched_nationalities(spark, data_folder(spark, tmp_path / "a", rows, known)).collect()
    assert [tuple(r) for r in got] == [("karbien", 2, "Karbie", "Karbia", 1), ("", 1, "Mo", "Mo", 2)]
    alone = jobs.unmatched_nationalities(spark, data_folder(spark, tmp_path / "b", rows[:1], [])).collect()
    assert [tuple(r) for r in alone] == [("karbien", 1, None, None, None)]


def test_country_profiles_are_complete_and_written(spark, tmp_path):
    film = lambda i, country, minutes: entity(i, "Infobox Cinéma (film)", {
        "Pays de production": country, "Durée": f"{minutes} minutes"})
    tower = entity(9, "Infobox Gratte-ciel", {"Pays": "Karbie", "Hauteur": "Toit : 318,7 m"})
    rows = [player(1, "Karbien", "1,80 m"), player(2, "Karbien"), player(2, "Karbien"), film(3, "Karbie", 90),
            film(4, "Karbe", 100), film(5, "karbie", 10), tower]
    known = [("K", "Karbia", "Karbie"), ("K2", "Karbia", "Karbe"), ("M", "Mo", "Mo")]
    out = str(tmp_path / "out")
    for _ in range(2):
        got = jobs.country_profiles(spark, data_folder(spark, tmp_path / str(_), rows, known), out)
    expected = [("Karbia", 3, 1.8, 2, 95.0, 1, 318.7), ("Mo", 0, None, 0, None, 0, None)]
    assert [tuple(r) for r in got.collect()] == expected
    assert sorted(map(tuple, spark.read.csv(out, header=True, schema=got.schema).collect())) == expected
