"""Very long texts take time in proportion to their length. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from infolens.llm.columns import line_keys
from infolens.llm.piece_codec import encode_documents
from infolens.llm.queries import piece_model
from infolens.llm.secret_scan import ASSIGN, ASSIGN_MIN, scan_secrets

LIMIT_SECONDS = 60


@pytest.fixture(autouse=True)
def in_time():
    start = time.perf_counter()
    yield
    assert time.perf_counter() - start < LIMIT_SECONDS


def test_line_keys_of_a_million_spaces(spark):
    text = "A" + " " * 1_000_000 + "b \n \t\n C"
    keys = spark.createDataFrame([(text,)], "t string").select(line_keys(F.col("t"))).first()[0]
    assert keys == [text.split("\n")[0].strip().lower(), "", "c"]


def test_a_hundred_thousand_hex_strings(spark):
    rng = random.Random(1)
    strings = ["%020x" % rng.getrandbits(80) for _ in range(100_000)]
    found = scan_secrets(spark.createDataFrame([(" ".join(strings),)], "text string")).select(
        F.expr("transform(pattern_spans, s -> s.start)"), F.size("entropy_spans")).first()
    assert found[0] == [21 * k for k in range(100_000)] and found[1] == 0


def test_a_million_letters_without_a_space(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghijklmnopqrst", k=n)) for n in (1_000_000, 300, 256, 255)]
    texts += ["ab" * 4000, "é" * 700, "aé日" * 400]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in encode_documents(df, piece_model()).collect():
        assert row.round_trip and row.piece_ids == model.encode(row.text)


def test_pattern_spans_equal_plain_python(spark):
    rng = random.Random(3)
    parts = ["password=", "Token: '", "api_key", "apikey=", " ", "\n", "é", "🙂", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef",
             "deadbeef", "x", "'", "=", "secret", "/", "Zz9"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choices(parts, k=4000))]

    def spans(text: str) -> list[tuple]:
        found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= ASSIGN_MIN]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return [(kind, a, b) for a, _, b, kind in sorted(found)]

    got = scan_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in got:
        assert [(s.kind, s.start, s.end) for s in row.pattern_spans] == spans(row.text)
        starts = [s.start for s in row.entropy_spans]
        assert starts == sorted(starts) and all(row.text[s.start:s.end] == s.text for s in row.entropy_spans)
