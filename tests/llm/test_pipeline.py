"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "copies int, dropped string, quality_score double, label string")


def test_one_whole_copy_stays(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]

    def text(lines: int) -> str:
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(lines))

    repeated, footer = text(9), "This line stands at the end of many documents"
    changed = repeated.replace(" ", " new ", 1)
    texts = [repeated, repeated, changed, repeated, repeated, None, "", " \n"]
    texts += [f"{text(6)}\n{footer}" for _ in range(30)]
    rows = [(i, t, rng.choice(["en", "de", None]), f"src{i % 5}", len(t or ""), 7, "mine", 0.5, "x")
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    left = {r.doc_id: r for r in docs.collect()}
    assert {i for i in left if i < 5} == {0} and left[0].text == repeated
    assert set(left) >= set(range(8, 38)) and left[9].dropped == "mine" and left[9].quality_score == 0.5
    assert [i for i in range(8, 38) if footer in left[i].text] == [37]

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "piece_ids", "round_trip"]
    assert encoded.where(~F.col("round_trip")).isEmpty()
    assert {r.doc_id for r in encoded.collect()} == {0, *range(8, 38)}
