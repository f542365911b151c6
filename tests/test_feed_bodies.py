"""What counts as a change message, on made-up bodies; CSV round trips; the publish source."""

from __future__ import annotations

import pytest

from infolens import cli, jobs
from infolens.functions import normalise as N
from infolens.plans import corpus
from infolens.sources import tables
from infolens.streaming import changes as CH
from infolens.streaming import runner

BODIES = {
    '{"timestamp": 5, "wiki": "a"}': None,
    ' {"timestamp": 5}\n': None,
    '{"timestamp": 5} {"timestamp": 6}': CH.NOT_JSON,
    '{"timestamp": 5}, {"timestamp": 6}': CH.NOT_JSON,
    '{"timestamp": 5} garbage }': CH.NOT_JSON,
    '{"timestamp": 5},"end"': CH.NOT_JSON,
    '{"timestamp": 5},"end"] junk': CH.NOT_JSON,
    '{"timestamp": 5}, 7] junk': CH.NOT_JSON,
    '{"timestamp": 5}] junk': CH.NOT_JSON,
    '[{"timestamp": 5}]': CH.NOT_JSON,
    '{"timestamp": 4, "timestamp": 5}': None,
    '{"timestamp": "5"}': CH.NO_TIMESTAMP,
    '{"timestamp": 1726358400000}': None,
    '{"timestamp": 9223372036854775807}': CH.OUT_OF_RANGE,
}


def test_bodies_are_exactly_one_object(spark):
    jobs._utc(spark)
    rows = [(0, i, b) for i, b in enumerate(BODIES)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value string")
    reasons = {r["value"]: r["reason"] for r in CH.window_rejects(messages).collect()}
    assert reasons == {b: r for b, r in BODIES.items() if r}
    timed = CH.events(messages).selectExpr("offset", "unix_seconds(event_time) AS t").collect()
    assert sorted(r["t"] for r in timed if r["t"] is not None) == [5, 5, 5, 1726358400000]


def test_csv_keeps_text(spark, tmp_path):
    texts = [" a ", "", None, "a\nb", 'say "x\\"', "\\", "c,d", "é\t"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for k, write in enumerate((tables.write_table, tables.write_single_csv)):
        path = str(tmp_path / str(k))
        write(df, path)
        back = tables.read_table(spark, path, df.schema, "csv").orderBy("i").collect()
        assert [r["t"] for r in back] == texts


def test_mandate_with_line_breaks(spark):
    df = spark.createDataFrame([("Albert\nBob 2020 -",), ("Al 2014 -2020\n",)], "t string")
    got = [tuple(r["m"]) for r in df.select(N.mandate("t").alias("m")).collect()]
    assert got[0] == ("Albert\nBob", 2020, None) and got[1][:2] == ("Al", 2014)


def test_infoboxes_per_article(spark):
    df = spark.sql("SELECT explode(array(null, array(), array(1, null), array())) AS infoboxes")
    assert [tuple(r) for r in corpus.infoboxes_per_article(df).collect()] == [(None, 1), (0, 2), (2, 1)]


def test_publish_reads_its_source_not_its_target(spark, monkeypatch, tmp_path):
    read, sent = [], []
    real = jobs.feed_stream
    monkeypatch.setattr(jobs, "feed_stream", lambda s, d: read.append(d) or real(s, d))
    monkeypatch.setattr(cli, "topic_stream", lambda *a: pytest.fail("read a topic"))
    monkeypatch.setattr(runner, "start_topic_sink", lambda *a, **k: sent.append((a[2], k)))
    monkeypatch.setattr(runner, "run_to_end", lambda q: q)
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    args = ["publish", "--servers", "b:1", "--topic", "t", "--checkpoint", str(tmp_path), "--once"]
    cli.main([*args, "--data", folder])
    assert read == [folder] and sent == [("t", {"available_now": True})]
    with pytest.raises(SystemExit):
        cli.main([*args, "--source-topic", "t"])
