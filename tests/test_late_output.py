"""Late events as an output, against the number that the windowed count dropped. Message bodies are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from infolens.sources.feed import feed_file_stream
from infolens.streaming import changes as CH
from infolens.streaming import late, runner
from tests.test_streaming import Feed, run_counts


def run_with_late(spark, folder, path):
    events = CH.events(feed_file_stream(spark, folder, max_files_per_trigger=1))
    runner.run_to_end(late.start_counts_with_late(events, path, path + "_ck", available_now=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_late_events_are_those_that_the_count_drops(spark, tmp_path, seed):
    rng = random.Random(seed)
    feed, events = Feed(str(tmp_path / "feed")), []
    out, counted, ck = (str(tmp_path / n) for n in ("late", "counts", "ck"))
    at = 1000
    for restart in range(2):  # the second round of files is read by restarted queries
        for _ in range(5):
            at += rng.choice([0, 2, 5, 9])
            batch = [(max(0, at - rng.choice([0, 0, 1, 4, 8, 15, 5000])), rng.choice(["a", "b", None])) for _ in range(9)]
            feed.add(batch)
            events += batch
        run_with_late(spark, feed.folder, out)
        _, windows = run_counts(spark, feed.folder, counted, ck)
        got = late.closed_windows(spark, out).collect()
        assert Counter((r.win_start // 1000, r.wiki, r.cnt) for r in got) == Counter(windows)
        written = spark.read.schema("win_start long, win_end long, wiki string, cnt long").option("header", True).csv(counted)
        dropped = runner.late_event_count(CH.events(spark.read.parquet(feed.folder)), written, ck)
        rows = late.late_events(spark, out).collect()
        assert len(rows) == len({r.offset for r in rows}) == dropped > 0
        assert all(events[r.offset - 1] == (r.timestamp, r.wiki) for r in rows)
    # Counted and late events of the closed windows are all events of those windows.
    closed = {r[:3]: r.cnt + r.n_late for r in late.window_completeness(spark, out).collect()}
    every = Counter((t // 3 * 3000, t // 3 * 3000 + 3000, w) for t, w in events)
    assert closed and all(every[k] == n for k, n in closed.items())


def test_no_messages_give_no_windows(spark, tmp_path):
    Feed(str(tmp_path / "feed")).add([])
    run_with_late(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    assert late.window_completeness(spark, str(tmp_path / "out")).count() == 0
