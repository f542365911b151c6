"""Nationality matching and footballer statistics against a plain-Python version."""

from __future__ import annotations

import random

import pytest

from infolens.plans import football, reports
from tests.conftest import articles_df, entity

# Made-up country reference: shared four-letter prefixes, accents, several words.
COUNTRIES = [
    ("NG", "Nigeria", "Nigéria"), ("NE", "Niger", "Niger"), ("FR", "France", "France"),
    ("ZA", "South Africa", "Afrique du Sud"), ("AF", "Africa Land", "Afrique"),
    ("US", "United States", "États-Unis"), ("IS1", "Isles One", "Îles Aland"),
    ("IS2", "Isles Two", "Îles Bland"), ("NA", "Namibia", "Namibie"),
]


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_match(token):
    cands = [(levenshtein(token.lower(), fr.lower()), fr, en) for _, en, fr in COUNTRIES
             if fr[:4] == token[:4]]
    return min(cands) if cands else None


def brute_stats(players, weight):
    groups = {}
    for nat, foot, height in players:
        if nat is None:
            continue
        token = nat.split(" ")[0]
        m = brute_match(token)
        if m is None:
            continue
        g = groups.setdefault((m[2], foot), {})
        t = g.setdefault(token, [])
        t.append(height)
    out = {}
    for (en, foot), by_token in groups.items():
        if foot not in ("left", "right", "both", None):
            continue
        n = sum(len(v) for v in by_token.values())
        heights = [h for v in by_token.values() for h in v if h is not None]
        if weight == "heights":
            avg = sum(heights) / len(heights) if heights else None
        else:
            num = 0.0
            for v in by_token.values():
                hs = [h for h in v if h is not None]
                if hs:
                    num += len(v) * (sum(hs) / len(hs))
            avg = num / n
        out[(en, foot)] = (n, avg)
    return out


def make_players(seed=7, n=400):
    rng = random.Random(seed)
    nats = ["Nigérian", "Nigérien", "Niger", "Français", "France Italie", "Afrique du Sud",
            "Afriqueland", "États-Unien", "Îles Blandais", "Îles", "Zzzland", "Namibien",
            None, "", " France", "Fran"]
    feet = ["Droit", "Gauche", "Ambidextre", "Droitier", None]
    rows = []
    for i in range(n):
        h = rng.choice([None, "1,82 m", "1,75 m", "1,90 m", "182 cm"])
        labels = {"Nationalité": rng.choice(nats), "Pied fort": rng.choice(feet), "Taille": h}
        rows.append(entity(i, "Infobox Footballeur", labels))
    rows.append(rows[0])  # a repeated article row counts twice
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    arts = articles_df(spark, make_players())
    countries = spark.createDataFrame(COUNTRIES, "code string, english string, french string")
    players = football.footballers(arts)
    return players, countries


def test_matching_against_brute_force(inputs):
    players, countries = inputs
    got = {r.nationality: (r.distance, r.country_fr, r.country_en)
           for r in football.nationality_matches(players, countries).collect()}
    tokens = {r.country.split(" ")[0] for r in players.collect() if r.country is not None}
    expected = {t: brute_match(t) for t in tokens if brute_match(t) is not None}
    assert got == expected
    # A tie at equal distance goes to the smaller French name.
    assert got["Îles"][1] == "Îles Aland"


@pytest.mark.parametrize("weight", ["heights", "rows"])
def test_stats_against_brute_force(inputs, weight):
    players, countries = inputs
    rows = [(r.country, r.foot, r.height) for r in players.collect()]
    expected = brute_stats(rows, weight)
    out = football.footballer_stats(players, countries, weight=weight).collect()
    got = {(r.country_ref, r.foot): (r.n_players, r.avg_height) for r in out}
    assert set(got) == set(expected)
    for k, (n, avg) in expected.items():
        assert got[k][0] == n
        assert (got[k][1] is None and avg is None) or abs(got[k][1] - avg) < 1e-9
    keys = [(r.country_ref, r.foot or "") for r in out]
    assert keys == sorted(keys)


def test_report_share_and_selection(spark):
    stats = spark.createDataFrame(
        [("A", "left", 1, 1.8), ("A", "right", 3, 1.7), ("B", "right", 5, None), ("B", None, 9, 1.6),
         ("C", "both", 2, 1.9)],
        "country_ref string, foot string, n_players bigint, avg_height double")
    share = {r.country_ref: r.pct_right for r in reports.right_foot_share(stats).collect()}
    assert share == {"A": 75.0, "B": None}
    sel = reports.football_selection(stats, "%", "%", 5).collect()
    assert [(r.country_ref, r.foot, r.pct_right) for r in sel] == [
        ("B", "right", None), ("A", "right", 75.0), ("C", "both", None), ("A", "left", 75.0)]
    sel_all = reports.football_selection(stats, "B%", None, 5).collect()
    assert [(r.country_ref, r.foot) for r in sel_all] == [("B", None), ("B", "right")]
    assert reports.total(reports.football_selection(stats, "Z%", "%", 5), "n_players").first()[0] is None
