"""Streaming jobs over a folder of message files. Message bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
from pyspark.sql import functions as F
import pyarrow.parquet as pq

from infolens.sources.feed import feed_file_stream
from infolens.streaming import changes as CH
from infolens.streaming import runner, windows as W

FEED_SCHEMA = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                         ("arrived", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
                         ("value", pa.string())])


class Feed:
    """Writes one Parquet file of messages per call, in arrival order."""

    def __init__(self, folder):
        self.folder = folder
        self.n = 0
        os.makedirs(folder, exist_ok=True)

    def add(self, events):
        rows = []
        for ts, wiki in events:
            self.n += 1
            value = json.dumps({"meta": {"uri": "u", "id": str(self.n), "domain": "d", "dt": "t",
                                         "offset": self.n},
                                "timestamp": ts, "wiki": wiki, "server_name": f"{wiki}.example.test"})
            rows.append({"partition": 0, "offset": self.n,
                         "arrived": dt.datetime(2024, 9, 15, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=self.n),
                         "key": wiki, "value": value})
        path = os.path.join(self.folder, f"part-{self.n:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, FEED_SCHEMA), path)
        os.utime(path, (1_000_000 + self.n, 1_000_000 + self.n))


def run_counts(spark, feed_dir, out, checkpoint, wikis=None, size="3 seconds"):
    stream = feed_file_stream(spark, feed_dir, max_files_per_trigger=1)
    counts = W.window_counts(CH.events(stream), size=size, delay="1 second", wikis=wikis)
    q = runner.run_to_end(runner.start_file_sink(counts, out, checkpoint, fmt="csv",
                                                 available_now=True))
    result = spark.read.schema(counts.schema).option("header", True).csv(out)
    rows = [(r.win_start // 1000, r.wiki, r.cnt) for r in result.collect()]
    return q, sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))


def test_late_rows_one_batch_behind_are_dropped(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    for batch in ([100, 101], [110], [100], [100], [108], [130]):
        feed.add([(t, "frwiki") for t in batch])
    q, got = run_counts(spark, feed.folder, str(tmp_path / "out"), str(tmp_path / "ck"))
    # The first late 100 arrives while the watermark still lags a batch behind
    # and is counted; the second is dropped; the window holding 130 stays open.
    assert got == [(99, "frwiki", 3), (108, "frwiki", 2)]
    assert runner.rows_dropped_late(q) == 1


def test_every_late_event_is_reported(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    for batch in ([100], [110], [111], [100] * 5, [130]):
        feed.add([(t, "frwiki") for t in batch])
    events = CH.events(spark.read.parquet(feed.folder))
    for run, (wikis, late) in enumerate([(None, 5), (["frwiki"], 5), (["dewiki"], 0)]):
        out, ck = str(tmp_path / f"out{run}"), str(tmp_path / f"ck{run}")
        run_counts(spark, feed.folder, out, ck, wikis=wikis)
        counts = spark.read.schema("win_start long, win_end long, wiki string, cnt long").option(
            "header", True).csv(out)
        assert runner.late_event_count(events, counts, ck, wikis) == late


def test_window_job_reports_late_events_and_keeps_rejects(spark, tmp_path, caplog):
    from infolens import jobs
    feed = Feed(str(tmp_path / "feed_messages.parquet"))
    # The third timestamp, made up for the test, is beyond what a timestamp can hold.
    feed.add([(100, "frwiki"), (110, "frwiki"), (10 ** 17, "frwiki")])
    counts = jobs.edit_window_counts(spark, str(tmp_path))
    assert [(r.win_start, r.cnt) for r in counts.collect()] == [(99_000, 1)]
    assert "edit_window_counts: 0 events dropped as late" in caplog.text
    stored = os.path.join(os.path.dirname(os.path.dirname(counts.inputFiles()[0])), "messages")
    assert [r.reason for r in spark.read.parquet(stored).where("reason IS NOT NULL").collect()] \
        == ["timestamp_out_of_range"]


def test_window_job_on_an_empty_feed(spark, tmp_path):
    from infolens import jobs
    Feed(str(tmp_path / "feed_messages.parquet")).add([])
    assert jobs.edit_window_counts(spark, str(tmp_path)).count() == 0


def test_restart_resumes_without_lost_or_repeated_windows(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.add([(100, "a"), (101, "b")])
    feed.add([(104, "a")])
    _, first = run_counts(spark, feed.folder, out, ck)
    assert first == [(99, "a", 1), (99, "b", 1)]
    feed.add([(107, "a"), (120, "b")])
    _, second = run_counts(spark, feed.folder, out, ck)
    assert second == [(99, "a", 1), (99, "b", 1), (102, "a", 1), (105, "a", 1)]


def test_selected_wikis_keep_the_watermark_of_all_events(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    feed.add([(100, "frwiki"), (100, "dewiki"), (101, "enwiki"), (104, None), (200, "dewiki")])
    _, got = run_counts(spark, feed.folder, str(tmp_path / "out"), str(tmp_path / "ck"),
                        wikis=["enwiki", "frwiki"])
    assert got == [(99, "enwiki", 1), (99, "frwiki", 1)]


def test_hourly_windows(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    feed.add([(3600, "a"), (7199, "a"), (7200, "a"), (10_801, "b")])
    _, got = run_counts(spark, feed.folder, str(tmp_path / "out"), str(tmp_path / "ck"), size="1 hour")
    assert got == [(3600, "a", 2), (7200, "a", 1)]


def test_running_counts_by_subdomain(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    feed.add([(1, "fr"), (2, "commons"), (3, "fr")])
    feed.add([(4, "de"), (5, "fr")])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    counts = W.edits_by_subdomain(feed_file_stream(spark, feed.folder, max_files_per_trigger=1))
    runner.run_to_end(runner.start_update_table(counts, out, ck, available_now=True))
    latest = runner.latest_updates(spark, out, ["country"])
    assert sorted(tuple(r) for r in latest.collect()) == [("de", 1), ("fr", 3)]


def test_late_events_listing(spark):
    rows = []
    for i, ts in enumerate([100, 101, 110, 100, 108, 111, 99]):
        rows.append((0, i, dt.datetime(2024, 9, 15, 0, 0, i), "w",
                     json.dumps({"timestamp": ts, "wiki": "w"})))
    messages = spark.createDataFrame(rows, "partition int, offset bigint, arrived timestamp, key string, value string")
    late = W.late_events(CH.events(messages)).collect()
    # After 110 arrives the watermark is 109 s: windows ending at or before it are closed.
    assert sorted((r.offset, r.timestamp) for r in late) == [(3, 100), (6, 99)]


def test_late_events_agree_for_any_bucket_count(spark):
    import random
    rng = random.Random(11)
    rows, t = [], 1000
    for i in range(3000):
        t += rng.choice([0, 1, 1, 2])
        ts = t - rng.choice([0] * 20 + [2, 5, 30, 700])
        rows.append((i % 6, i, dt.datetime(2024, 9, 15) + dt.timedelta(milliseconds=37 * i), "w",
                     json.dumps({"timestamp": ts, "wiki": "w"})))
    messages = spark.createDataFrame(rows, "partition int, offset bigint, arrived timestamp, key string, value string")
    events = CH.events(messages).checkpoint()
    # Plain-Python arrival-order scan.
    expected, seen = set(), None
    for p, o, _, _, v in rows:
        ts = json.loads(v)["timestamp"]
        if seen is not None and (ts // 3) * 3 + 3 <= seen - 1:
            expected.add(o)
        seen = ts if seen is None else max(seen, ts)
    for n in (1, 7, 64, 300):
        got = {r.offset for r in W.late_events(events, buckets=n).collect()}
        assert got == expected


def test_cli_window_job_once_with_rejects(spark, tmp_path, capsys):
    from infolens.cli import main
    feed = Feed(str(tmp_path / "data" / "feed_messages.parquet"))
    feed.add([(100, "frwiki"), (101, "enwiki"), (110, "frwiki")])
    # A made-up body that is not JSON, stored as its own file.
    bad = [{"partition": 0, "offset": 99, "arrived": dt.datetime(2024, 9, 15, tzinfo=dt.timezone.utc),
            "key": None, "value": "not json"}]
    pq.write_table(pa.Table.from_pylist(bad, FEED_SCHEMA), str(tmp_path / "data" / "feed_messages.parquet" / "bad.parquet"))
    out, rejects = tmp_path / "windows", tmp_path / "rejects"
    main(["windows", "--data", str(tmp_path / "data"), "--out", str(out), "--rejects", str(rejects),
          "--checkpoint", str(tmp_path / "ck"), "--once"])
    counts = spark.read.schema("win_start bigint, win_end bigint, wiki string, cnt bigint").option("header", True).csv(str(out))
    assert sorted((r.win_start, r.wiki, r.cnt) for r in counts.collect()) == [(99000, "enwiki", 1), (99000, "frwiki", 1)]
    rej = spark.read.schema("partition int, offset bigint, value string, reason string").option("header", True).csv(str(rejects))
    assert [(r.offset, r.reason) for r in rej.collect()] == [(99, "not_json")]


def test_bucket_of_matches_bisect(spark):
    import bisect
    from infolens.operators.buckets import bucket_index
    cuts = sorted({float(x * 7 % 1000) for x in range(1, 200)})
    values = [float(v) for v in range(-5, 1010, 3)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.b for r in df.select(bucket_index(F.col("v"), cuts).alias("b")).collect()]
    assert got == [bisect.bisect_right(cuts, v) if v is not None else 0 for v in values]


def test_events_within_the_delay_are_never_dropped(spark, tmp_path):
    import random
    rng = random.Random(5)
    feed = Feed(str(tmp_path / "feed"))
    seen, events = 1000, []
    for _ in range(8):
        batch = []
        for _ in range(4):
            ts = max(seen - 1, seen + rng.choice([-1, 0, 0, 1, 2, 4]))
            seen = max(seen, ts)
            batch.append((ts, rng.choice(["a", "b", None])))
        feed.add(batch)
        events += batch
    q, got = run_counts(spark, feed.folder, str(tmp_path / "out"), str(tmp_path / "ck"))
    watermark = max(t for t, _ in events) - 1
    expected = {}
    for t, w in events:
        start = (t // 3) * 3
        if start + 3 <= watermark:
            expected[(start, w)] = expected.get((start, w), 0) + 1
    assert runner.rows_dropped_late(q) == 0
    assert got == sorted(((s, w, n) for (s, w), n in expected.items()),
                         key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
