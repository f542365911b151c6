"""Film summaries and report queries against plain-Python versions."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from infolens.plans import films, reports


def film_rows(spark, seed=3, n=3000):
    rng = random.Random(seed)
    genres = ["drame", "comédie", "film", "western", "unknown", "épouvante", "action", "noir",
              "policier", "animation", "aventure", "guerre"]
    countries = ["France", "Italie", "Afrique", None, "Îles", "Niger", "Japon"]
    rows = []
    for i in range(n):
        g = genres[min(int(rng.expovariate(0.4)), len(genres) - 1)]
        rows.append((i, f"t{i}", rng.choice(countries), g, rng.choice([rng.randint(60, 180), 90, 95])))
    return spark.createDataFrame(rows, "id bigint, title string, country string, genre string, duration_m int"), rows


def rank_value(values, p):
    s = sorted(values)
    return s[math.ceil(p * len(s)) - 1]


def test_summaries_by_genre(spark):
    df, rows = film_rows(spark)
    by_genre = {}
    for r in rows:
        by_genre.setdefault(r[3], []).append(r[4])
    got = {r.genre: r for r in films.stats_by_genre(df).collect()}
    assert set(got) == set(by_genre)
    for g, vals in by_genre.items():
        r = got[g]
        n = len(vals)
        assert r.n_movies == n and r.max_duration == max(vals) and r.min_duration == min(vals)
        assert abs(r.avg_duration - sum(vals) / n) < 1e-9
        assert r.median_duration == statistics.median(vals)
        s = sorted(vals)
        tol = math.ceil(n / 1000)
        for q, p in ((r.dur_q1, 0.25), (r.dur_q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(s) if v == q]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert r.min_duration <= r.dur_q1 <= r.median_duration <= r.dur_q3 <= r.max_duration


def test_exact_quartiles(spark):
    df, rows = film_rows(spark, seed=5, n=500)
    by_genre = {}
    for r in rows:
        by_genre.setdefault(r[3], []).append(r[4])
    got = {r.genre: (r.n_movies, r.dur_q1, r.dur_q3) for r in films.exact_quartiles_by_genre(df).collect()}
    assert got == {g: (len(v), rank_value(v, 0.25), rank_value(v, 0.75)) for g, v in by_genre.items()}


def test_genre_country_table_and_top_n(spark):
    df, rows = film_rows(spark)
    table = films.stats_by_genre_country(df)
    cells = {}
    for r in rows:
        if r[2] is None or r[2] == "Afrique":
            continue
        cells.setdefault((r[3], r[2]), []).append(r[4])
    got = table.collect()
    assert {(r.genre, r.country): r.n_movies for r in got} == {k: len(v) for k, v in cells.items()}
    assert [(r.country, r.genre) for r in got] == sorted((r.country, r.genre) for r in got)

    genre_totals = {}
    for (g, _), v in cells.items():
        genre_totals[g] = genre_totals.get(g, 0) + len(v)
    expected_genres = sorted(genre_totals.items(), key=lambda kv: (-kv[1], kv[0]))
    for limit in (5, 10, 300):
        top = [(r.genre, r.n_movies) for r in reports.top_genres(table, limit).collect()]
        assert top == expected_genres[:min(10, limit)]

    top_g = {g for g, _ in expected_genres[:5]}
    country_totals = {}
    for (_, c), v in cells.items():
        country_totals[c] = country_totals.get(c, 0) + len(v)
    top_c = {c for c, _ in sorted(country_totals.items(), key=lambda kv: (-kv[1], kv[0]))[:5]}
    sel = reports.genre_country_cells(table, "d%", 5, 5).collect()
    assert {(r.genre, r.country) for r in sel} == {
        k for k in cells if k[0] in top_g and k[1] in top_c and k[0].startswith("d")}
    total = reports.total(reports.genre_country_cells(table, "%", 5, 5), "n_movies").first()[0]
    assert total == sum(len(v) for k, v in cells.items() if k[0] in top_g and k[1] in top_c)


def test_boxplot_capitalises_and_orders(spark):
    df, _ = film_rows(spark)
    out = reports.genre_boxplot(films.stats_by_genre(df), films.stats_by_genre_country(df), 10).collect()
    assert len(out) == 10
    assert all(r.genre[0] == r.genre[0].upper() for r in out)
    assert "Épouvante" in {r.genre for r in out} or "épouvante" not in {r.genre.lower() for r in out}
    keys = [(-r.median_duration, r.genre) for r in out]
    assert keys == sorted(keys)


def test_skyscraper_search_with_totals(spark):
    stats = spark.createDataFrame(
        [("France", 3, 300.0, 100.0, 200.0), ("Finland", 3, None, None, None), ("Japan", 9, 600.0, 150.0, 300.0),
         ("Chile", 1, 90.0, 90.0, 90.0)],
        "country string, n_skyscrapers bigint, max_height double, min_height double, avg_height double")
    top = reports.top_skyscraper_rows(stats, 3)
    assert [r.country for r in top.collect()] == ["Japan", "Finland", "France"]
    out = [tuple(r) for r in reports.search_with_totals(top, "F").collect()]
    assert out == [("Finland", 3, None, None, None), ("France", 3, 300.0, 100.0, 200.0),
                   ("Selected countries", 6, 300.0, 100.0, 200.0)]
    none = [tuple(r) for r in reports.search_with_totals(top, "zzz").collect()]
    assert none == [("Selected countries", None, None, None, None)]


@pytest.mark.parametrize("limit", [1, 2, 300])
def test_top_skyscraper_countries(spark, limit):
    stats = spark.createDataFrame([("B", 2), ("A", 2), ("C", 5)], "country string, n_skyscrapers bigint")
    got = [tuple(r) for r in reports.top_skyscraper_countries(stats, limit).collect()]
    assert got == [("C", 5), ("A", 2), ("B", 2)][:limit]


def test_exact_option_of_the_summaries(spark):
    df, rows = film_rows(spark, seed=9, n=800)
    by_country = {}
    for r in rows:
        by_country.setdefault(r[2], []).append(r[4])
    got = {r.country: (r.n_movies, r.dur_q1, r.dur_q3) for r in films.stats_by_country(df, exact=True).collect()}
    assert got == {c: (len(v), rank_value(v, 0.25), rank_value(v, 0.75)) for c, v in by_country.items()}
    exact = {r.genre: (r.dur_q1, r.dur_q3) for r in films.stats_by_genre(df, exact=True).collect()}
    assert exact == {r.genre: (r.dur_q1, r.dur_q3) for r in films.exact_quartiles_by_genre(df).collect()}
