"""Typing change messages. All message bodies below are made up for the tests."""

from __future__ import annotations

import json

from infolens.streaming import changes as CH

META = {"uri": "u", "id": "m1", "domain": "fr.example.test", "dt": "2024-09-15T00:00:00Z", "offset": 7}


def body(**kw):
    return json.dumps(kw)


MESSAGES = [
    (0, 0, body(meta=META, id=1, title="Été", timestamp=100, user="u1", bot=True, wiki="frwiki",
                server_name="fr.example.test", length={"old": 1, "new": 2})),
    (0, 1, "not json at all"),
    (0, 2, '{"meta": {"uri": "u"}, "id": 2, "timestamp": 10'),            # cut off
    (0, 3, "[1, 2]"),                                                      # not an object
    (0, 4, body(meta=META, id=3, title="no time")),                        # no timestamp
    (0, 5, body(meta=META, id=4, timestamp="100")),                        # timestamp as text
    (0, 6, body(meta=META, id=5, timestamp=100.5)),                        # not an integer
    (1, 0, body(meta=META, id=None, title=None, timestamp=101, user=None, bot=None, wiki=None)),
    (1, 1, '{"title": "caf\\u00e9 \\ud83d\\ude00", "timestamp": 102, "user": "x"}'),  # escapes, no meta
    (1, 2, body(meta={k: v for k, v in META.items() if k != "dt"}, timestamp=103)),   # meta lacks dt
    (1, 3, body(meta={**META, "dt": None}, timestamp=104, bot=False)),                 # dt null: kept
    (1, 4, body(timestamp=105) + " trailing"),                             # not valid JSON
    (1, 5, "  " + body(timestamp=106, wiki="enwiki")),                     # leading spaces
    (1, 5, "  " + body(timestamp=106, wiki="enwiki")),                     # redelivered copy
    (2, 0, body(timestamp=-9223372036854775808, wiki="x")),                # far outside time range
]


def messages(spark):
    return spark.createDataFrame(MESSAGES, "partition int, offset bigint, value string")


def test_parse_and_rejects_partition_the_messages(spark):
    df = messages(spark)
    parsed = CH.parse_changes(df).collect()
    rejects = {(r.partition, r.offset): r.reason for r in CH.change_rejects(df).collect()}
    assert len(parsed) + len(rejects) == len(MESSAGES)
    assert rejects == {(0, 1): "not_json", (0, 2): "not_json", (0, 3): "not_json",
                       (0, 4): "no_timestamp", (0, 5): "no_timestamp", (0, 6): "no_timestamp",
                       (1, 4): "not_json"}
    by_ts = {r.timestamp: r for r in parsed}
    assert by_ts[100].is_bot is True and by_ts[100].title == "Été"
    assert by_ts[101].id is None and by_ts[101].is_bot is False and by_ts[101].wiki is None
    assert by_ts[102].title == "café \U0001F600"
    assert sorted(r.timestamp for r in parsed) == [-9223372036854775808, 100, 101, 102, 103, 104, 106, 106]


def test_records_need_all_meta_keys(spark):
    df = messages(spark)
    kept = CH.change_records(df).collect()
    assert sorted(r.timestamp for r in kept if r.timestamp is not None) == [100, 101, 104]
    assert sorted(r.id for r in kept if r.id is not None) == [1, 3, 4, 5]
    rejected = [((r.partition, r.offset), r.reason) for r in CH.record_rejects(df).collect()]
    assert ((1, 2), "no_meta") in rejected and ((0, 1), "not_json") in rejected
    assert len(kept) + len(rejected) == len(MESSAGES)


def test_topic_records_round_trip(spark):
    records = CH.change_records(messages(spark))
    out = CH.topic_records(records).collect()
    src = {(r.id, r.timestamp): r.asDict(recursive=True) for r in records.collect()}
    for r in out:
        value = json.loads(r.value)
        assert set(value) == {"meta", "id", "title", "comment", "timestamp", "user", "bot", "length",
                              "server_url", "server_name", "wiki", "parsedcomment"}
        assert value == src[(value["id"], value["timestamp"])]
        assert r.key == (None if value["wiki"] is None else value["wiki"].encode())
        assert r.headers[0].key == "server_name"
        expected_header = value["server_name"].encode() if value["server_name"] else None
        assert (None if r.headers[0].value is None else bytes(r.headers[0].value)) == expected_header


def test_feed_and_log_lines(spark):
    df = messages(spark)
    feed = CH.change_feed(df).collect()
    assert len(feed) == 11
    assert {r.id for r in feed} >= {"1", "3", None}
    lines = sorted(r.line for r in CH.change_log_lines(df).collect())
    assert "Title: None, User: None" in lines and "Title: Été, User: u1" in lines


def test_event_time_units(spark):
    df = messages(spark)
    secs = {r.timestamp: r.event_time for r in CH.events(df, "s").collect()}
    millis = {r.timestamp: r.event_time for r in CH.events(df, "ms").collect()}
    assert secs[100].timestamp() == 100 and millis[100].timestamp() == 0.1
    assert secs[-9223372036854775808] is None


def test_bot_share(spark):
    from infolens.streaming.windows import bot_share
    rows = spark.createDataFrame([("fr", True), ("fr", False), ("fr", False), ("de", None), (None, True)],
                                 "wiki string, is_bot boolean")
    out = [tuple(r) for r in bot_share(rows).collect()]
    assert out == [("fr", 3, 1, 33.333), (None, 1, 1, 100.0), ("de", 1, 0, 0.0)]


def test_published_records_round_trip_on_the_feed(spark, data_root):
    import os
    from infolens import jobs
    folder = os.path.join(data_root, "sf0.01")
    records = jobs.normalise_changes(spark, folder).collect()
    published = jobs.publish_changes(spark, folder).collect()
    assert len(published) == len(records)
    expected = sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in records)
    got = sorted(json.dumps(json.loads(p.value), sort_keys=True) for p in published)
    assert got == expected
    for p in published:
        value = json.loads(p.value)
        assert (None if p.key is None else bytes(p.key).decode()) == value["wiki"]
