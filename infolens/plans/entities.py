"""Generic entity extraction: any infobox type, any labels, any rules.

An entity is data, not code: a type name, a mapping of output columns to
field labels, and optional normalisation rules. The built-in jobs (communes,
footballers, films, skyscrapers) are instances of this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.functions.infobox import attributes
from infolens.plans.corpus import of_type


def extract_entities(articles: DataFrame, type_name: str, labels: dict[str, str],
                     id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One row per article row of ``type_name``: id, name and one text column
    per ``{column: field label}`` from the first section of the first infobox.
    A single projection over the scan: no explode, no shuffle."""
    return of_type(articles, type_name).select(
        F.col("identifier").alias(id_col), F.col("name").alias(name_col),
        *attributes(labels, "infoboxes"))


def normalise(df: DataFrame, rules: dict[str, tuple[str, Callable[[Column], Column]]]) -> DataFrame:
    """Add typed columns: ``{new column: (source column, rule)}``.

    A rule is any ``Column -> Column`` function: one of
    :mod:`infolens.functions.normalise`, a caller's own expression, or a
    vectorised ``pandas_udf`` where no built-in expression fits.
    """
    return df.withColumns({name: rule(F.col(source)) for name, (source, rule) in rules.items()})
