"""Deduplication and page statistics over several micro-batches. Messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from infolens import jobs, schemas
from infolens.sources.feed import feed_file_stream
from infolens.streaming import offsets, pages, runner, sessions
from tests.conftest import article, articles_df

FEED_SCHEMA = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                         ("arrived", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
                         ("value", pa.string())])
START = dt.datetime(2024, 9, 15, tzinfo=dt.timezone.utc)


def body(event_id, **fields) -> str:
    return json.dumps({"meta": {"id": event_id}, "wiki": "frwiki", "type": "edit", "namespace": 0, **fields})


@pytest.fixture
def feed(tmp_path):
    """Adds one file of ``(partition, offset, seconds of arrival, body)`` per call."""
    folder = tmp_path / "data" / "feed_messages.parquet"
    folder.mkdir(parents=True)

    def add(*messages):
        n = len(os.listdir(folder))
        rows = [{"partition": p, "offset": o, "arrived": START + dt.timedelta(seconds=s), "key": None,
                 "value": v} for p, o, s, v in messages]
        path = str(folder / f"part-{n:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, FEED_SCHEMA), path)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))

    add.data = str(tmp_path / "data")
    add.folder = str(folder)
    return add


def places(df):
    return sorted((r["partition"], r["offset"]) for r in df.collect())


def test_first_message_of_each_event_is_kept_over_restarts(spark, feed, tmp_path):
    kept = str(tmp_path / "kept")
    feed((0, 1, 10, body("a")), (0, 1, 10, body("a")), (1, 1, 9, body("a", n=1)), (0, 2, 11, "not JSON"),
         (0, 2, 11, "not JSON"), (0, 3, 12, "not JSON"), (0, 4, 13, body("at:0:9")), (0, 5, 13, body(7)))
    assert places(jobs.deduplicated_feed(spark, feed.data, kept)) == [(0, 2), (0, 3), (0, 4), (0, 5), (1, 1)]
    # A later run brings a retry, a new event and a message that arrived before the one kept so far.
    feed((1, 2, 20, body("a")), (1, 3, 21, body("b")), (2, 1, 8, body("a", n=2)), (0, 9, 30, "{"))
    got = jobs.deduplicated_feed(spark, feed.data, kept)
    assert places(got) == [(0, 2), (0, 3), (0, 4), (0, 5), (0, 9), (1, 3), (2, 1)]
    assert got.columns == schemas.FEED_MESSAGE.fieldNames()
    assert places(jobs.deduplicated_feed(spark, feed.data)) == places(got)
    # The result fed in again comes out unchanged.
    again = str(tmp_path / "again")
    got.write.parquet(f"{again}/feed_messages.parquet")
    assert sorted(map(tuple, jobs.deduplicated_feed(spark, again).collect())) == sorted(map(tuple, got.collect()))


def test_late_messages_change_the_ranking_of_their_hour(spark, feed, tmp_path):
    hits = [(h, w, t) for h in (0, 1) for k, (w, t) in enumerate([("a", "x"), ("a", "y"), ("b", "x"), ("é", "x")])
            for _ in range(k % 3 + 1)]
    late = [(0, "a", "x")] * 4 + [(2, "a", "x")]
    for k, batch in enumerate([hits[:5], hits[5:], late, [(0, "a", None), (0, None, "x")]]):
        feed(*[(0, 100 * k + i, i, body("e", timestamp=3600 * h + i, wiki=w, title=t))
               for i, (h, w, t) in enumerate(batch)])
    feed((1, 1, 1, body("e", timestamp=2 ** 63 - 1, title="t")), (1, 2, 1, body("e", timestamp="5", title="t")))
    stream = feed_file_stream(spark, feed.folder, max_files_per_trigger=1)
    jobs._utc(spark)
    counts = pages.hourly_page_counts(stream)
    out, keys = str(tmp_path / "out"), ["win_start", "wiki", "title"]
    runner.run_to_end(runner.start_update_table(counts, out, str(tmp_path / "ck"), available_now=True,
                                                keys=keys, compact_every=2))
    assert runner._snapshots(spark, out) == [1, 3]
    ranked = pages.most_changed(runner.latest_updates(spark, out, keys, counts.schema), limit=3)
    expected = []
    for hour in range(3):
        total = Counter((w, t) for h, w, t in hits + late if h == hour)
        best = sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(hour * 3_600_000, k + 1, *page, n) for k, (page, n) in enumerate(best)]
    assert sorted(map(tuple, ranked.collect())) == expected
    assert sorted(map(tuple, jobs.most_changed_pages_hourly(spark, feed.data, 3).collect())) == expected


def test_incomplete_snapshots_are_not_read(spark, tmp_path):
    out = str(tmp_path / "table")
    for n, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        spark.createDataFrame(rows, "k string, n int").write.parquet(f"{out}/batch_id={n}")
    spark.createDataFrame([("z", 9)], "k string, n int").write.parquet(f"{out}_snapshots/upto=1")
    read = lambda: dict(map(tuple, runner.latest_updates(spark, out, ["k"]).collect()))
    assert read() == {"z": 9, "c": 3}
    os.rename(f"{out}_snapshots/upto=1/_SUCCESS", f"{out}_snapshots/upto=1/_unfinished")
    assert read() == {"a": 2, "b": 1, "c": 3}


def test_pages_changed_after_their_stored_revision(spark, feed):
    def at(seconds):
        return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)

    stored = [article(1, "Old", modified=at(100)), article(1, "Old", modified=at(90)), article(2, "Same", modified=at(200)),
              article(3, "Undated"), article(4, "old", modified=at(999)), article(5, "Unchanged", modified=at(1))]
    articles_df(spark, stored).write.parquet(f"{feed.data}/articles.parquet")
    feed(*[(0, i, i, body("e", timestamp=ts, title=t)) for i, (t, ts) in enumerate(
        [("Old", 101), ("Old", 50), ("Same", 200), ("Undated", 3), ("New", 7), ("New", 7)])])
    feed(*[(1, i, i, body("e", **{"timestamp": 500, "title": "Same", **f})) for i, f in enumerate(
        [{"wiki": "enwiki"}, {"namespace": 1}, {"type": "log"}, {"timestamp": "500"}, {"title": None}])])
    got = sorted((r.title, r.in_dump, r.stored_modified is not None, r.last_changed)
                 for r in jobs.pages_to_refresh(spark, feed.data).collect())
    assert got == [("New", False, False, 7), ("Old", True, True, 101), ("Undated", True, False, 3)]


def test_page_totals_go_on_in_later_runs(spark, feed, tmp_path):
    kept, edit = str(tmp_path / "kept"), {"title": "P", "timestamp": 50, "user": "ann", "length": {"new": 7}}
    assert jobs.page_edit_totals(spark, feed.data, str(tmp_path / "none")).collect() == []
    feed((0, 1, 10, body("a", **edit)), (0, 1, 10, body("a", **edit)), (1, 1, 9, body("a", **edit)),
         (0, 2, 11, body("b", **{**edit, "timestamp": 40, "user": "bob"})), (0, 3, 12, body("c", **{**edit, "type": "log"})),
         (0, 4, 13, body("d", **{**edit, "timestamp": "60"})), (0, 5, 13, body("e", **{**edit, "title": None})), (0, 6, 1, "{"))
    assert list(map(tuple, jobs.page_edit_totals(spark, feed.data, kept).collect())) == [("frwiki", "P", 2, 40, 50, "ann", 7)]
    # Nothing new, then a repeated event, a late edit, one that ties for the latest, and another page.
    assert len(jobs.page_edit_totals(spark, feed.data, kept).collect()) == 1
    feed((1, 7, 20, body("a", **edit)), (1, 8, 21, body("f", **{**edit, "timestamp": 1})),
         (1, 9, 22, body("g", **{**edit, "user": None, "length": None})), (1, 10, 22, body("h", **{**edit, "title": "p"})))
    expected = [("frwiki", "P", 4, 1, 50, None, None), ("frwiki", "p", 1, 50, 50, "ann", 7)]
    assert sorted(map(tuple, jobs.page_edit_totals(spark, feed.data, kept).collect())) == expected
    feed((2, 1, 30, body("h", **{**edit, "title": "p"})))
    assert sorted(map(tuple, jobs.page_edit_totals(spark, feed.data, kept).collect())) == expected
    assert sorted(os.listdir(f"{kept}/totals")) == ["copy=0", "copy=1"]
    assert sorted(map(tuple, jobs.page_edit_totals(spark, feed.data).collect())) == expected


def test_sessions_equal_a_walk_through_each_history(spark):
    rng = random.Random(3)
    rows = [(u, rng.choice([0, 86_400, -86_400, 10 ** 6]) + rng.randint(-900, 900) * 10, rng.choice(["w", None]),
             rng.choice(["x", "y", None])) for u in ["hot"] * 300 + ["a", "b", "é"] * 12]
    rows += [("far", t, "w", "x") for t in (-2 ** 63, 2 ** 63 - 1, 2 ** 63 - 1)]
    expected = []
    for user in {r[0] for r in rows}:
        session = []
        for row in [*sorted((r for r in rows if r[0] == user), key=lambda r: r[1]), None]:
            if session and (row is None or row[1] - session[-1][1] > 100):
                pages_seen = {r[2:] for r in session if None not in r[2:]}
                expected.append((user, session[0][1], session[-1][1], len(session), len(pages_seen)))
                session = []
            session.append(row)
    changes = spark.createDataFrame(rows, "user string, timestamp long, wiki string, title string")
    assert sorted(map(tuple, sessions.edit_sessions(changes, pause=100).collect())) == sorted(expected)


def test_missing_ranges_are_filled_by_late_messages(spark, feed, tmp_path, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_BITS", 2)
    rng, kept, held = random.Random(5), str(tmp_path / "kept"), set()
    place = lambda t, p, o: json.dumps({"meta": {"topic": t, "partition": p, "offset": o}})
    for run in range(3):
        batch = [(rng.choice("ab"), rng.randint(0, 1), rng.randint(-40, 200)) for _ in range(60)]
        held |= set(batch)
        feed(*[(0, 1000 * run + i, i, place(*b)) for i, b in enumerate(batch + batch[:9])],
             (1, run, 1, place("a", 0, 500.5)), (1, 10 + run, 1, place(7, 0, 900)), (1, 20 + run, 1, "{"))
        expected = []
        for source in {h[:2] for h in held}:
            known = sorted(o for *s, o in held if tuple(s) == source)
            expected += [(*source, a + 1, b - 1, b - a - 1) for a, b in zip(known, known[1:]) if b - a > 1]
        assert sorted(map(tuple, jobs.missing_change_ranges(spark, feed.data, kept).collect())) == sorted(expected)
