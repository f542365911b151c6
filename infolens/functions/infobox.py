"""Lookups into the nested infobox tree.

An article carries ``infoboxes[] -> has_parts[] (sections) -> has_parts[]
(fields {type, name, value})``. The first infobox's name is the article's
entity type, and entity attributes are the values of labelled fields in the
first section of that first infobox. ``get`` (not ``[i]``) is used
throughout, so a missing or empty array gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infolens import schemas


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_infobox(infoboxes: str | Column = "infoboxes") -> Column:
    """The first infobox struct, NULL when the array is NULL or empty."""
    return F.get(_col(infoboxes), 0)


def entity_type(infoboxes: str | Column = "infoboxes") -> Column:
    """Name of the first infobox: the article's type."""
    return first_infobox(infoboxes).getField("name")


def first_section_fields(infoboxes: str | Column = "infoboxes") -> Column:
    """Fields of the first section of the first infobox (array of structs)."""
    return F.get(first_infobox(infoboxes).getField("has_parts"), 0).getField("has_parts")


def field_value(fields: Column, label: str) -> Column:
    """Value of the first field whose label equals ``label`` exactly, else NULL.

    ``array_position`` finds the first matching label (NULL labels never
    match); ``get`` at position -1 is NULL when there is none.
    """
    position = F.array_position(fields.getField("name"), F.lit(label))
    return F.get(fields.getField("value"), position - 1)


def attribute(label: str, infoboxes: str | Column = "infoboxes") -> Column:
    """Value of the first field labelled ``label`` in the article's first section."""
    return field_value(first_section_fields(infoboxes), label)


def attributes(mapping: dict[str, str], infoboxes: str | Column = "infoboxes") -> list[Column]:
    """One text column per ``{column_name: field_label}`` entry."""
    fields = first_section_fields(infoboxes)
    return [field_value(fields, label).alias(name) for name, label in mapping.items()]


def has_text_parts(df: DataFrame, infoboxes: str = "infoboxes") -> bool:
    """True when the infoboxes' sections are still raw JSON text."""
    element = df.schema[infoboxes].dataType.elementType
    return isinstance(element["has_parts"].dataType, T.StringType)


def parse_parts(infoboxes: str | Column = "infoboxes") -> Column:
    """Infoboxes with sections given as JSON text, turned into the typed tree."""
    sections = schemas.INFOBOX["has_parts"].dataType
    return F.transform(_col(infoboxes), lambda ib: F.struct(
        ib["name"].alias("name"), ib["type"].alias("type"),
        F.from_json(ib["has_parts"], sections).alias("has_parts")))


def with_typed_parts(df: DataFrame, infoboxes: str = "infoboxes") -> DataFrame:
    """``df`` with typed infobox sections, parsing them if they are text."""
    if infoboxes in df.columns and has_text_parts(df, infoboxes):
        return df.withColumn(infoboxes, parse_parts(infoboxes))
    return df
