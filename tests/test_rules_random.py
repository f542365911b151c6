"""Normalisation rules against plain-Python versions on many generated strings.

The strings are assembled from fragments that sit near each rule's pattern:
digits, spaces (ASCII, no-break, narrow no-break, tab), decimal commas and
dots, units, parentheses and words. Python's ``re`` with ASCII classes plays
the reference; one Spark job per rule checks all strings at once.
"""

from __future__ import annotations

import random
import re

import pytest

from infolens.functions import normalise as N

FRAGMENTS = [
    "0", "1", "7", "12", "05", "2021", "1983", "12345", "99999999999", " ", "  ", " ", " ",
    "\t", ",", ".", "-", " -", "- ", "(", ")", "( ", "hab.", "hab", "hab./km", "km", "km2", "km 2",
    "km²", "ha", "m", " m", "cm", "minutes", "min", "heure", "°", "′", "″", "nord", "sud", "Est",
    "OUEST", "est", "ouest", "Nord", "Gauche", "droit", "Droitier", "ambidextre", "Toit :", "Antenne",
    "Albert", "Bob", "depuis", "Élise", "é", "x", "abc", "_", "'", "janvier",
]

INT_MAX = 2**31 - 1


def strings(n=1500, seed=17):
    rng = random.Random(seed)
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 9))))
    # Well-formed shapes, so every branch of each rule is reached.
    for _ in range(200):
        d = lambda k: str(rng.randint(0, 10**k))
        out += [
            f"{d(3)}{rng.choice([' ', chr(160), chr(8239), ''])}{d(3)} hab. ({rng.randint(1900, 2030)})",
            f"{d(4)},{d(1)} hab./km {rng.choice(['2', '²'])}",
            f"{d(2)}° {d(2)}′ {d(2)}″ {rng.choice(['nord', 'sud'])}, {d(3)}° {d(2)}′ {d(2)}″ {rng.choice(['est', 'ouest'])}",
            f"Nom Prénom {rng.randint(1950, 2024)} -{rng.choice(['', ' ', str(rng.randint(1990, 2030))])}",
            f"{rng.randint(1, 2)},{rng.randint(10, 99)}{rng.choice([' m', 'm', chr(160) + 'm'])}",
            f"{d(3)}{rng.choice([',', '.', ' '])}{d(1)} m",
            f"{d(3)} {rng.choice(['minutes', 'min', 'heures'])}",
        ]
    return out


def despace(s):
    return s.replace(" ", " ").replace(" ", " ")


def search(pattern, s, group=1, flags=0):
    m = re.search(pattern, s, re.ASCII | flags)
    return m.group(group) if m else None


def to_int(text):
    if text is None or not re.fullmatch(r"[0-9]+", text, re.ASCII):
        return None
    v = int(text)
    return v if v <= INT_MAX else None


def to_float(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def py_postal(s):
    return search(r"[0-9]+\.?[0-9]*", despace(s), 0)


def py_population(s):
    g = search(r"([0-9\s]+)\s*hab\.", despace(s))
    return None if g is None else to_int(g.replace(" ", ""))


def py_year(s):
    return to_int(search(r"\([^)]*?([0-9]{4})", despace(s)))


def py_density(s):
    g = search(r"([0-9]+(?:[,.][0-9]+)?)hab\./km2", despace(s).replace(" ", ""))
    return None if g is None else to_float(g.replace(",", "."))


def py_area(s):
    g = search(r"([0-9]+(?:[,.][0-9]+)?)km2", despace(s).replace(" ", ""))
    return None if g is None else to_float(g.replace(",", "."))


def py_mayor(s):
    return search(r"^(.+?)\s+([0-9]{4})", despace(s))


def py_end_year(s):
    return to_int(search(r"-\s*([0-9]{4})$", despace(s)))


COORD = (r"^([0-9]+)\s*°\s*([0-9]+)\s*′\s*([0-9]+)\s*″\s*(nord|sud)\s*,"
         r"\s*([0-9]+)\s*°\s*([0-9]+)\s*′\s*([0-9]+)\s*″\s*(est|ouest)")


def py_coord(s, part):
    m = re.search(COORD, despace(s), re.ASCII | re.IGNORECASE)
    if not m:
        return None
    base = 1 if part == "lat" else 5
    d, mi, se = (int(m.group(base + i)) for i in range(3))
    if max(d, mi, se) > INT_MAX:
        return None
    value = ((5 * (3600 * d + 60 * mi + se) + 9) // 18) / 1000
    negative = m.group(base + 3).lower() in ("sud", "ouest")
    return -value if negative else value


def py_person_height(s):
    m = re.match(r"([0-9],[0-9]{2})\s", despace(s), re.ASCII)
    return float(m.group(1).replace(",", ".")) if m else None


def py_foot(s):
    out = despace(s).lower()
    for fr, en in N.FOOT_WORDS:
        out = out.replace(fr, en)
    return out


def py_building(s):
    g = search(r"([0-9]+[.,0-9]*)\sm", despace(s))
    return None if g is None else to_float(g.replace(",", "."))


def py_duration(s):
    return to_int(search(r"([0-9]+)\s+minutes", despace(s)))


def py_genre(s):
    return despace(s).split(" ")[0].lower().replace(",", "")


def py_country(s):
    return despace(s).split(" ")[0]


CASES = [
    ("postal_code", lambda c: N.postal_code(c), py_postal),
    ("population", lambda c: N.population(c), py_population),
    ("census_year", lambda c: N.census_year(c), py_year),
    ("density", lambda c: N.density(c), py_density),
    ("area", lambda c: N.area(c), py_area),
    ("mayor", lambda c: N.mandate(c).getField("mayor"), py_mayor),
    ("end_year", lambda c: N.mandate(c).getField("end_year"), py_end_year),
    ("lat", lambda c: N.coordinates(c).getField("lat"), lambda s: py_coord(s, "lat")),
    ("lon", lambda c: N.coordinates(c).getField("lon"), lambda s: py_coord(s, "lon")),
    ("person_height", lambda c: N.person_height(c), py_person_height),
    ("foot", lambda c: N.foot(c), py_foot),
    ("building_height", lambda c: N.building_height(c), py_building),
    ("film_duration", lambda c: N.film_duration(c), py_duration),
    ("primary_genre", lambda c: N.primary_genre(c), lambda s: py_genre(s)),
    ("primary_country", lambda c: N.primary_country(c), py_country),
]


@pytest.fixture(scope="module")
def texts(spark):
    values = strings()
    return values, spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


@pytest.mark.parametrize("name,rule,expected", CASES, ids=[c[0] for c in CASES])
def test_rule_matches_plain_python(texts, name, rule, expected):
    values, df = texts
    got = {r.i: r.v for r in df.select("i", rule(df["s"]).alias("v")).collect()}
    for i, s in enumerate(values):
        want = "unknown" if (s is None and name == "primary_genre") else (None if s is None else expected(s))
        assert got[i] == want, (name, s)
