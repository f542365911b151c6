"""Shared fixtures: one local Spark session, the test-data folder, row builders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from infolens import schemas
from infolens.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "infolens-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def field(name, value):
    return {"type": "field", "name": name, "value": value}


def section(fields, name=None):
    return {"name": name, "type": "section", "has_parts": fields}


def infobox(name, sections):
    return {"name": name, "type": "infobox", "has_parts": sections}


def article(identifier, name, infoboxes=None, n_chars=None, created=None, modified=None):
    return {
        "identifier": identifier, "name": name, "date_created": created,
        "date_modified": modified,
        "version": None if n_chars is None else {"number_of_characters": n_chars},
        "infoboxes": infoboxes,
    }


def articles_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ARTICLE)


def entity(identifier, type_name, labels: dict, name=None, extra_sections=None):
    """An article whose first infobox is ``type_name`` with ``labels`` in its first section."""
    fields = [field(k, v) for k, v in labels.items()]
    sections = [section(fields)] + (extra_sections or [])
    return article(identifier, name or f"article {identifier}", [infobox(type_name, sections)])
