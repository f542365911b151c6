"""Token counts against the tokenizer's own, on odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from infolens.llm.queries import byte_tokenizer
from infolens.llm.token_counts import pieces, token_counter


@pytest.mark.parametrize("known", [3, 500_000])
def test_counts_equal_the_tokenizers_own(spark, known):
    rng = random.Random(4)
    parts = ["word", "it's", " ", "  ", "\n", "\t", "é", "日本", "🙂", "<|endoftext|>", "1234", "...", "\0", "\x1f", " ", " "]
    texts = [None, "", " ", " a", "a ", "abcdefghij" * 100_000, " " * 1_000_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    own = Tokenizer.from_str(byte_tokenizer())
    expected = [len(e) for e in own.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(2)
    got = dict(df.select("id", token_counter(byte_tokenizer(), known)(F.col("text"))).collect())
    assert [got[i] for i in range(len(texts))] == expected


def test_pieces_make_up_the_text():
    for text in ["", "a b c", " a  b", "a\0 b", "x\n y"]:
        assert "".join(pieces(text)) == text
