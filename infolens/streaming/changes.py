"""Typing change messages.

Each message body is parsed exactly once into a VARIANT (``try_parse_json``:
strict JSON, NULL when it does not parse). All typed fields are read from
that value in one projection; the keep/reject decision then emits zero or
one record per message through ``inline`` (a flatMap), instead of a filter
that the optimizer would push below the projection and so parse again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

META_KEYS = ["uri", "id", "domain", "dt", "offset"]
STRING_FIELDS = ["title", "comment", "user", "server_url", "server_name", "wiki", "parsedcomment"]

NOT_JSON = "not_json"
NO_TIMESTAMP = "no_timestamp"
NO_META = "no_meta"

# A body is one JSON object. The parser stops after the first value, so bodies are parsed as
# the first element of an array whose second is the body's own hash, which no body can
# contain: text after the object then breaks the array or moves the hash.
_STARTS_AS_OBJECT = r"^[ \t\n\r]*\{"
_PARSED = "try_parse_json(concat('[', value, ',', xxhash64(value), ']'))"
_ONE_VALUE = "try_variant_get(_v, '$[1]', 'bigint') = xxhash64(value)"

# Seconds that a timestamp can hold, with room for the end of its window.
_MAX_SECONDS = 9_223_372_000_000
OUT_OF_RANGE = "timestamp_out_of_range"


def _in_body(path: str) -> str:
    return path.replace("$", "$[0]", 1)


def _get(path: str, type_: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{_in_body(path)}', '{type_}')")


def _integer(path: str) -> Column:
    """A JSON integer as bigint; NULL for any other JSON type (text, fraction)."""
    kind = F.expr(f"schema_of_variant(variant_get(_v, '{_in_body(path)}'))")
    return F.when(kind == F.lit("BIGINT"), _get(path, "bigint"))


def _is_text(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{_in_body(path)}'))") == "STRING"


def _present(path: str) -> Column:
    """The key exists (its value may be JSON null)."""
    return F.expr(f"variant_get(_v, '{_in_body(path)}')").isNotNull()


def with_body(messages: DataFrame) -> DataFrame:
    """Add ``_v`` (an array with the parsed body first) and ``_is_object`` (the body is
    exactly one JSON object). Of repeated keys the last counts, if the session
    sets ``spark.sql.variant.allowDuplicateKeys``, as the jobs do."""
    is_object = F.regexp_like("value", F.lit(_STARTS_AS_OBJECT)) & F.expr(_ONE_VALUE)
    return (messages.withColumn("_v", F.expr(_PARSED))
            .withColumn("_is_object", F.coalesce(is_object, F.lit(False))))


def _has_integer_timestamp() -> Column:
    kind = F.expr("schema_of_variant(variant_get(_v, '$[0].timestamp'))")
    return F.coalesce(kind == F.lit("BIGINT"), F.lit(False))


def _has_meta() -> Column:
    cond = F.lit(True)
    for key in META_KEYS:
        cond = cond & _present(f"$.meta.{key}")
    return cond


def _emit(df: DataFrame, keep: Column, record: list[Column], passthrough: list[str]) -> DataFrame:
    """Zero or one output row per input row: ``record`` where ``keep`` holds."""
    body = F.when(keep, F.array(F.struct(*record)))
    return df.select(*passthrough, F.inline(body))


def _is_bot_strict() -> Column:
    return F.coalesce(F.expr("to_json(variant_get(_v, '$[0].bot'))") == F.lit("true"), F.lit(False))


def _record_or_reason(body: DataFrame, keep: Column, record: list[Column], reason: Column) -> DataFrame:
    """One row per message, parsed once: its ``record``, or ``reason`` and ``value`` if it has none."""
    kept = F.coalesce(keep, F.lit(False))
    return _emit(body, F.lit(True), [
        F.when(kept, F.struct(*record)).alias("record"), F.when(~kept, reason).alias("reason"),
        F.when(~kept, F.col("value")).alias("value")], ["partition", "offset"])


def _forwarded_record() -> list[Column]:
    meta = F.struct(*[(_integer(f"$.meta.{k}") if k == "offset" else _get(f"$.meta.{k}", "string"))
                      .alias(k) for k in META_KEYS])
    return [
        meta.alias("meta"),
        _integer("$.id").alias("id"),
        _get("$.title", "string").alias("title"),
        _get("$.comment", "string").alias("comment"),
        _integer("$.timestamp").alias("timestamp"),
        _get("$.user", "string").alias("user"),
        _get("$.bot", "boolean").alias("bot"),
        _get("$.length", "struct<old: bigint, new: bigint>").alias("length"),
        _get("$.server_url", "string").alias("server_url"),
        _get("$.server_name", "string").alias("server_name"),
        _get("$.wiki", "string").alias("wiki"),
        _get("$.parsedcomment", "string").alias("parsedcomment"),
    ]


def change_records(messages: DataFrame) -> DataFrame:
    """Forwarded record of each readable message: five meta fields and eleven
    top-level fields. Messages that are not JSON objects, or whose ``meta``
    lacks one of the five keys, give no row (see :func:`record_rejects`)."""
    return _emit(with_body(messages), F.col("_is_object") & _has_meta(), _forwarded_record(), [])


def _record_reason() -> Column:
    return F.when(~F.col("_is_object"), F.lit(NOT_JSON)).otherwise(F.lit(NO_META))


def records_and_rejects(messages: DataFrame) -> DataFrame:
    """:func:`change_records` and :func:`record_rejects` in one table: ``record`` or ``reason`` is NULL."""
    return _record_or_reason(with_body(messages), F.col("_is_object") & _has_meta(),
                             _forwarded_record(), _record_reason())


def record_rejects(messages: DataFrame) -> DataFrame:
    """Messages :func:`change_records` cannot forward, with their position and reason."""
    keep = ~(F.col("_is_object") & _has_meta())
    return _emit(with_body(messages), keep, [_record_reason().alias("reason")],
                 ["partition", "offset", "value"])


def _typed_event() -> list[Column]:
    return [
        _integer("$.id").alias("id"),
        _get("$.title", "string").alias("title"),
        _integer("$.timestamp").alias("timestamp"),
        _get("$.user", "string").alias("user"),
        _is_bot_strict().alias("is_bot"),
        _get("$.server_name", "string").alias("server_name"),
        _get("$.wiki", "string").alias("wiki"),
    ]


def parse_changes(messages: DataFrame) -> DataFrame:
    """Typed change events: JSON objects with an integer ``timestamp`` (epoch seconds)."""
    return _emit(with_body(messages), F.col("_is_object") & _has_integer_timestamp(), _typed_event(), [])


def _event_reason() -> Column:
    return F.when(~F.col("_is_object"), F.lit(NOT_JSON)).otherwise(F.lit(NO_TIMESTAMP))


def changes_and_rejects(messages: DataFrame) -> DataFrame:
    """:func:`parse_changes` and :func:`change_rejects` in one table: ``record`` or ``reason`` is NULL."""
    return _record_or_reason(with_body(messages), F.col("_is_object") & _has_integer_timestamp(),
                             _typed_event(), _event_reason())


def change_rejects(messages: DataFrame) -> DataFrame:
    """Messages :func:`parse_changes` cannot type: ``not_json`` or ``no_timestamp``."""
    keep = ~(F.col("_is_object") & _has_integer_timestamp())
    return _emit(with_body(messages), keep, [_event_reason().alias("reason")],
                 ["partition", "offset", "value"])


def _event_time(unit: str) -> Column:
    """The body's ``timestamp`` as event time; NULL where no timestamp can hold it."""
    if unit not in ("s", "ms"):
        raise ValueError("unit must be 's' or 'ms'")
    ts = _get("$.timestamp", "bigint")
    most = _MAX_SECONDS * (1000 if unit == "ms" else 1)
    as_time = F.timestamp_millis(ts) if unit == "ms" else F.timestamp_seconds(ts)
    return F.when(ts.between(-most, most), as_time)


def _not_counted(unit: str) -> Column:
    """Why no window counts a message; NULL if one does."""
    return (F.when(~F.col("_is_object"), NOT_JSON).when(~_has_integer_timestamp(), NO_TIMESTAMP)
            .when(_event_time(unit).isNull(), OUT_OF_RANGE))


def window_rejects(messages: DataFrame, unit: str = "s") -> DataFrame:
    """Messages that no window counts: those of :func:`change_rejects`, and events whose
    timestamp lies beyond what a timestamp can hold."""
    reason = _not_counted(unit)
    return _emit(with_body(messages), reason.isNotNull(), [reason.alias("reason")],
                 ["partition", "offset", "value"])


def events_and_rejects(messages: DataFrame, unit: str = "s") -> DataFrame:
    """One row per message, parsed once: an event for windowing with a NULL ``reason``, or the
    ``value`` of a message that no window counts with the reason."""
    reason = _not_counted(unit)
    record = [_get("$.wiki", "string").alias("wiki"), _get("$.timestamp", "bigint").alias("timestamp"),
              F.when(reason.isNull(), _event_time(unit)).alias("event_time"), reason.alias("reason"),
              F.when(reason.isNotNull(), F.col("value")).alias("value")]
    return _emit(with_body(messages), F.lit(True), record, ["partition", "offset"])


def change_feed(messages: DataFrame) -> DataFrame:
    """Stateless projection of every JSON-object message: id as text, title,
    server name and bot flag."""
    body = with_body(messages)
    record = [
        _integer("$.id").cast("string").alias("id"),
        _get("$.title", "string").alias("title"),
        _get("$.server_name", "string").alias("server_name"),
        _get("$.bot", "boolean").alias("bot"),
    ]
    return _emit(body, F.col("_is_object"), record, [])


def _or_none(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def change_log_lines(messages: DataFrame) -> DataFrame:
    """``Title: <title>, User: <user>`` per JSON-object message."""
    body = with_body(messages)
    line = F.concat(F.lit("Title: "), _or_none(_get("$.title", "string")),
                    F.lit(", User: "), _or_none(_get("$.user", "string")))
    return _emit(body, F.col("_is_object"), [line.alias("line")], [])


def server_labels(messages: DataFrame) -> DataFrame:
    """First label of ``server_name`` for every JSON-object message."""
    body = with_body(messages)
    label = F.substring_index(_get("$.server_name", "string"), ".", 1)
    return _emit(body, F.col("_is_object"), [label.alias("label")], [])


def events(messages: DataFrame, unit: str = "s") -> DataFrame:
    """Valid events with their event time, for windowing.

    ``unit`` is the unit of the payload's ``timestamp``: ``s`` (epoch seconds)
    or ``ms``. Values that no timestamp can hold give a NULL event time;
    :func:`window_rejects` lists them.
    """
    body = with_body(messages)
    record = [
        _get("$.wiki", "string").alias("wiki"),
        _get("$.timestamp", "bigint").alias("timestamp"),
        _event_time(unit).alias("event_time"),
    ]
    position = [c for c in ("partition", "offset", "arrived") if c in messages.columns]
    return _emit(body, F.col("_is_object") & _has_integer_timestamp(), record, position)


def topic_records(records: DataFrame) -> DataFrame:
    """Keyed topic records for forwarded changes: key the wiki, value the JSON
    record (NULL fields written as JSON null), one ``server_name`` header."""
    fields = ["meta", "id", "title", "comment", "timestamp", "user", "bot", "length",
              "server_url", "server_name", "wiki", "parsedcomment"]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    header = F.struct(F.lit("server_name").alias("key"),
                      F.encode(F.col("server_name"), "UTF-8").alias("value"))
    return records.select(F.encode(F.col("wiki"), "UTF-8").alias("key"),
                          value.alias("value"), F.array(header).alias("headers"))


def _event_key() -> Column:
    """Equal for all messages of one event: the text at ``meta.id``, or the message's own place in
    the feed if it has none."""
    own_place = F.concat_ws(":", F.lit("at"), "partition", "offset")
    event = F.when(F.col("_is_object") & _is_text("$.meta.id"), F.concat(F.lit("id:"), _get("$.meta.id", "string")))
    return F.coalesce(event, own_place).alias("event")


def with_event_key(messages: DataFrame) -> DataFrame:
    """Add ``event``, which tells the messages of one event (see :func:`_event_key`)."""
    return _emit(with_body(messages), F.lit(True), [_event_key()],
                 ["partition", "offset", "arrived", "key", "value"])


def keyed_edits(messages: DataFrame) -> DataFrame:
    """``event``, place and ``edit`` of every message: the page, time, user and new length of an edit
    or creation, NULL for any other message."""
    is_edit = (F.col("_is_object") & _has_integer_timestamp() & _get("$.type", "string").isin("edit", "new")
               & _get("$.wiki", "string").isNotNull() & _get("$.title", "string").isNotNull())
    edit = F.struct(_get("$.wiki", "string").alias("wiki"), _get("$.title", "string").alias("title"),
                    _get("$.timestamp", "bigint").alias("timestamp"), _get("$.user", "string").alias("user"),
                    _integer("$.length.new").alias("length"))
    return _emit(with_body(messages), F.lit(True), [_event_key(), F.when(is_edit, edit).alias("edit")],
                 ["partition", "offset", "arrived"])


def user_changes(messages: DataFrame) -> DataFrame:
    """``user, timestamp, wiki, title`` of every change with an integer timestamp and a user."""
    keep = F.col("_is_object") & _has_integer_timestamp() & _get("$.user", "string").isNotNull()
    return _emit(with_body(messages), keep, [
        _get("$.user", "string").alias("user"), _get("$.timestamp", "bigint").alias("timestamp"),
        _get("$.wiki", "string").alias("wiki"), _get("$.title", "string").alias("title")], [])


def source_places(messages: DataFrame) -> DataFrame:
    """``topic, source_partition, source_offset``: where the source keeps each event that names its place."""
    partition, offset = _integer("$.meta.partition"), _integer("$.meta.offset")
    keep = F.col("_is_object") & _is_text("$.meta.topic") & partition.isNotNull() & offset.isNotNull()
    return _emit(with_body(messages), keep, [
        _get("$.meta.topic", "string").alias("topic"), partition.alias("source_partition"),
        offset.alias("source_offset")], [])


def hourly_page_hits(messages: DataFrame) -> DataFrame:
    """``win_start`` (epoch milliseconds of the hour), ``wiki`` and ``title`` of every message that has
    them all. An hour that a long cannot hold in milliseconds is none."""
    hour = F.expr("try_multiply(_hour, 3600000L)")
    hits = _emit(with_body(messages), F.col("_is_object") & _has_integer_timestamp(), [
        F.expr("CAST(floor(CAST(try_variant_get(_v, '$[0].timestamp', 'bigint') AS DECIMAL(20, 0)) / 3600) AS BIGINT)")
        .alias("_hour"), _get("$.wiki", "string").alias("wiki"), _get("$.title", "string").alias("title")], [])
    return hits.select(hour.alias("win_start"), "wiki", "title").where(
        "win_start IS NOT NULL AND wiki IS NOT NULL AND title IS NOT NULL")


def page_edits(messages: DataFrame, wiki: str) -> DataFrame:
    """``title, timestamp`` (epoch seconds) of each edit or creation of an article in one wiki."""
    keep = (F.col("_is_object") & _has_integer_timestamp() & (_get("$.wiki", "string") == wiki)
            & (_integer("$.namespace") == 0) & _get("$.type", "string").isin("edit", "new")
            & _get("$.title", "string").isNotNull())
    return _emit(with_body(messages), keep, [
        _get("$.title", "string").alias("title"), _get("$.timestamp", "bigint").alias("timestamp")], [])
