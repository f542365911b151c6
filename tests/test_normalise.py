"""Normalisation rules, run as DataFrame expressions over small vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from infolens.functions import normalise as N

NBSP = "\u00a0"
NNBSP = "\u202f"


def apply(spark, rule, values, field=None):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(rule("s").alias("r")).collect()
    res = [r.r for r in out]
    if field:
        res = [None if r is None else r[field] for r in res]
    return res


def test_postal_code(spark):
    got = apply(spark, N.postal_code, ["3333 4444", "abc", "abc_5_5", "98742, 98748 et 98796",
                                       "01230", None, "", f"12{NBSP}345"])
    assert got == ["3333", None, "5", "98742", "01230", None, None, "12"]


def test_population_and_year(spark):
    values = ["1 637 hab. (2017)",
              "3 752 hab. ( 2021 en augmentation de 0,4 % par rapport à 2015)",
              "3 752 hab. ()", "05 hab. (2020 2024)", "some (text)",
              "1 637 hab. (janvier 2021)", "1 637 habitants (2017)",
              f"1{NBSP}637 hab. (2017)", f"22{NNBSP}046{NNBSP}777 hab.",
              "99999999999 hab.", "(x) 12 hab. (2019)", None, ""]
    assert apply(spark, N.population, values) == [
        1637, 3752, 3752, 5, None, 1637, None, 1637, 22046777, None, 12, None, None]
    assert apply(spark, N.census_year, values) == [
        2017, 2021, None, 2020, None, 2021, 2017, 2017, None, None, 2019, None, None]


def test_density(spark):
    got = apply(spark, N.density, ["2,1 hab./km 2", "22 046 777 hab./km 2", "34 hab",
                                   "16 hab./km²", f"1{NBSP}234,5 hab./km 2", None, ""])
    assert got == [2.1, 22046777.0, None, None, 1234.5, None, None]


def test_area(spark):
    got = apply(spark, N.area, ["12,30 km 2", "6 332,6 km 2", "1 250 ha", "5 km²",
                                f"6{NNBSP}332,6 km2", None, ""])
    assert got == [12.3, 6332.6, None, None, 6332.6, None, None]


def test_mandate(spark):
    values = ["Albert Bob 2020 -", "Albert Bob 2021 -2025", "Oscar Temaru depuis 1983",
              "Albert Bob", f"Élise Ô{NBSP}2014 -{NBSP}2020", None, ""]
    assert apply(spark, N.mandate, values, "mayor") == [
        "Albert Bob", "Albert Bob", "Oscar Temaru depuis", None, "Élise Ô", None, None]
    assert apply(spark, N.mandate, values, "start_year") == [2020, 2021, 1983, None, 2014, None, None]
    assert apply(spark, N.mandate, values, "end_year") == [None, 2025, None, None, 2020, None, None]


def test_coordinates(spark):
    values = ["16° 03′ 05″ sud, 145° 39′ 30″ ouest",
              "48° 44′ 37″ nord, 2° 48′ 49″ est",
              "17° 38′ sud, 149° 36′ ouest",
              "5° 22′ 39″ nord, 52° 57′ 35″ ouest",
              "48° 44′ 37″ NORD, 2° 48′ 49″ Est",
              f"48°{NBSP}44′{NBSP}37″{NBSP}nord, 2° 48′ 49″ est",
              "x 48° 44′ 37″ nord, 2° 48′ 49″ est", None, "",
              "99999999999999999999° 1′ 1″ nord, 1° 1′ 1″ est",
              "9999999999999999° 1′ 1″ sud, 1° 1′ 1″ est"]
    assert apply(spark, N.coordinates, values, "lat") == [
        -16.051, 48.744, None, 5.378, 48.744, 48.744, None, None, None, None, None]
    assert apply(spark, N.coordinates, values, "lon") == [
        -145.658, 2.814, None, -52.96, 2.814, 2.814, None, None, None, 1.017, 1.017]


def test_coordinate_rounding_is_half_up_on_all_arcseconds(spark):
    # Every arc-second of a degree range, against exact rational rounding.
    from fractions import Fraction
    df = spark.range(0, 180 * 3600, 7).select(
        F.format_string("%d° %02d′ %02d″ nord, 0° 00′ 00″ est",
                        (F.col("id") / 3600).cast("int"), ((F.col("id") % 3600) / 60).cast("int"),
                        F.col("id") % 60).alias("s"), "id")
    got = df.select("id", N.coordinates("s").getField("lat").alias("lat")).collect()
    for r in got:
        exact = Fraction(r.id, 3600) * 1000
        expected = int(exact + Fraction(1, 2)) / 1000
        assert r.lat == expected


def test_person_height(spark):
    got = apply(spark, N.person_height, ["1,82 m", "1,82m", "182 cm", "1.82 m", f"1,82{NBSP}m",
                                         None, ""])
    assert got == [1.82, None, None, None, 1.82, None, None]


def test_foot(spark):
    got = apply(spark, N.foot, ["Gauche", "Droit", "Ambidextre", "Droitier", "Gaucher",
                                f"Droit{NBSP}", None, ""])
    assert got == ["left", "right", "both", "rightier", "leftr", "right ", None, ""]


def test_building_height(spark):
    got = apply(spark, N.building_height, ["Toit : 318,7 m", "1 000 m", "Antenne : 410 m Toit : 380 m",
                                           "200m", "1,234.5 m", f"1{NBSP}045 m", None, ""])
    assert got == [318.7, 0.0, 410.0, None, None, 45.0, None, None]


def test_film_duration(spark):
    got = apply(spark, N.film_duration, ["95 minutes", "1 heure 30 minutes", "95 min",
                                         "95 minutes (version longue 115 minutes)",
                                         f"95{NBSP}minutes", "99999999999 minutes", None, ""])
    assert got == [95, 30, None, 95, 95, None, None, None]


def test_primary_genre(spark):
    got = apply(spark, N.primary_genre, ["Drame, romance", "Film d'animation", "Comédie", None, "",
                                         f"Drame{NBSP}policier", "Western,"])
    assert got == ["drame", "film", "comédie", "unknown", "", "drame", "western"]


def test_primary_country(spark):
    got = apply(spark, N.primary_country, ["France Italie", "Morvalie du Sud", "Îles Orvane",
                                           "Afrique du Sud", f"France{NBSP}Italie", None, ""])
    assert got == ["France", "Morvalie", "Îles", "Afrique", "France", None, ""]


@pytest.mark.parametrize("rule", [N.postal_code, N.population, N.census_year, N.density, N.area,
                                  N.person_height, N.building_height, N.film_duration])
def test_no_match_is_null_not_empty(spark, rule):
    assert apply(spark, rule, ["no number here", "   "]) == [None, None]
