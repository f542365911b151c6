"""Normalisation rules: free French infobox text to typed values.

Each rule is a pure column expression built from Spark's regex and string
functions, so it runs inside whole-stage code generation with no Python
worker. A pattern that does not match gives NULL (never an empty string),
and every rule first turns no-break spaces (U+00A0, U+202F) into ASCII
spaces, since the dump uses them as thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACES = "\u00a0\u202f"

# Strong-foot words, replaced in this order after lower-casing.
FOOT_WORDS = [("gauche", "left"), ("droit", "right"), ("ambidextre", "both")]

POSTAL_CODE = r"\d+\.?\d*"
POPULATION = r"([\d\s]+)\s*hab\."
CENSUS_YEAR = r"\([^)]*?(\d{4})"
DENSITY = r"(\d+(?:[,.]\d+)?)hab\./km2"
AREA = r"(\d+(?:[,.]\d+)?)km2"
MANDATE_START = r"(?s)^(.+?)\s+(\d{4})"
MANDATE_END = r"-\s*(\d{4})\z"
COORDINATES = (
    r"(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,"
    r"\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)"
)
PERSON_HEIGHT = r"^(\d,\d{2})\s"
BUILDING_HEIGHT = r"(\d+[.,\d]*)\sm"
FILM_DURATION = r"(\d+)\s+minutes"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def despace(c: str | Column) -> Column:
    """Turn no-break spaces into ASCII spaces."""
    return F.translate(_col(c), NO_BREAK_SPACES, "  ")


def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` (the given group), NULL when there is none."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def _decimal_comma_number(text: Column) -> Column:
    return F.translate(text, ",", ".").try_cast("double")


def postal_code(c: str | Column) -> Column:
    """First number of the field, as text so leading zeros survive."""
    return extract(despace(c), POSTAL_CODE, 0)


def population(c: str | Column) -> Column:
    """Inhabitants: digits and spaces before ``hab.``, spaces removed, as int."""
    digits = F.replace(extract(despace(c), POPULATION, 1), F.lit(" "), F.lit(""))
    # Only a pure digit run is a number: a cast would also trim tabs or newlines.
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("int"))


def census_year(c: str | Column) -> Column:
    """First four digits inside a parenthesis, as int."""
    return extract(despace(c), CENSUS_YEAR, 1).try_cast("int")


def _number_before_unit(c: str | Column, pattern: str) -> Column:
    squeezed = F.replace(despace(c), F.lit(" "), F.lit(""))
    return _decimal_comma_number(extract(squeezed, pattern, 1))


def density(c: str | Column) -> Column:
    """Inhabitants per km², from text such as ``2,1 hab./km 2``."""
    return _number_before_unit(c, DENSITY)


def area(c: str | Column) -> Column:
    """Area in km², from text such as ``6 332,6 km 2``."""
    return _number_before_unit(c, AREA)


def mandate(c: str | Column) -> Column:
    """Struct ``(mayor, start_year, end_year)`` from ``Name 2014 -2020``."""
    text = despace(c)
    return F.struct(
        extract(text, MANDATE_START, 1).alias("mayor"),
        extract(text, MANDATE_START, 2).try_cast("int").alias("start_year"),
        extract(text, MANDATE_END, 1).try_cast("int").alias("end_year"),
    )


def _arc_value(text: Column, deg: int, sign_group: int, negative_word: str) -> Column:
    d, m, sec = [extract(text, COORDINATES, deg + i).try_cast("bigint") for i in range(3)]
    # try_ arithmetic: absurdly long digit runs give NULL instead of an overflow.
    arcsec = F.try_add(F.try_add(F.try_multiply(d, F.lit(3600)), F.try_multiply(m, F.lit(60))), sec)
    # Degrees to three decimals, rounded half-up in integer arithmetic:
    # arcsec / 3600 * 1000 = arcsec * 5 / 18, plus 9/18 to round.
    scaled = F.try_add(F.try_multiply(arcsec, F.lit(5)), F.lit(9))
    magnitude = F.floor(scaled / 18) / 1000
    negative = F.lower(extract(text, COORDINATES, sign_group)) == negative_word
    return F.when(negative, -magnitude).otherwise(magnitude)


def coordinates(c: str | Column) -> Column:
    """Struct ``(lat, lon)`` in signed decimal degrees from ``D° M′ S″ nord, D° M′ S″ est``.

    The text must start with both parts, seconds included; otherwise both are NULL.
    """
    text = despace(c)
    return F.struct(
        _arc_value(text, 1, 4, "sud").alias("lat"),
        _arc_value(text, 5, 8, "ouest").alias("lon"),
    )


def person_height(c: str | Column) -> Column:
    """Metres from a leading ``d,dd`` followed by white space (``1,82 m``)."""
    return _decimal_comma_number(extract(despace(c), PERSON_HEIGHT, 1))


def foot(c: str | Column) -> Column:
    """Strong foot: lower-cased French words replaced by left, right, both."""
    out = F.lower(despace(c))
    for french, english in FOOT_WORDS:
        out = F.replace(out, F.lit(french), F.lit(english))
    return out


def building_height(c: str | Column) -> Column:
    """Metres from the first ``<number> m`` (``Toit : 318,7 m``)."""
    return _decimal_comma_number(extract(despace(c), BUILDING_HEIGHT, 1))


def film_duration(c: str | Column) -> Column:
    """Minutes from the first ``<digits> minutes``."""
    return extract(despace(c), FILM_DURATION, 1).try_cast("int")


def first_word(c: str | Column) -> Column:
    """Text up to the first space (all of it when there is none)."""
    return F.substring_index(despace(c), " ", 1)


def primary_country(c: str | Column) -> Column:
    """First word of a production-country list."""
    return first_word(c)


def primary_genre(c: str | Column) -> Column:
    """First word of a genre list, lower-cased, commas removed; ``unknown`` if missing."""
    genre = F.replace(F.lower(first_word(c)), F.lit(","), F.lit(""))
    return F.coalesce(genre, F.lit("unknown"))
