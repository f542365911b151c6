"""Declared schemas for the inputs.

The article dump is read with a narrow, fully nullable schema: undeclared keys
(abstract, url, the revision id, ...) are never materialised, and nested
column pruning keeps the scan to the fields a job touches.
"""

from pyspark.sql import types as T

FIELD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

SECTION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("has_parts", T.ArrayType(FIELD)),
])

INFOBOX = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("has_parts", T.ArrayType(SECTION)),
])

INFOBOXES = T.ArrayType(INFOBOX)

# The same infoboxes with each one's sections kept as raw JSON text, to be
# parsed only for the articles a job keeps (deferred parsing of the dump).
INFOBOXES_TEXT = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("has_parts", T.StringType()),
]))

ARTICLE = T.StructType([
    T.StructField("identifier", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
    T.StructField("date_modified", T.TimestampType()),
    T.StructField("version", T.StructType([
        T.StructField("number_of_characters", T.IntegerType()),
    ])),
    T.StructField("infoboxes", INFOBOXES),
])

ARTICLE_TEXT_PARTS = T.StructType(
    [f if f.name != "infoboxes" else T.StructField("infoboxes", INFOBOXES_TEXT) for f in ARTICLE.fields])

STAGED_ARTICLE = T.StructType([
    T.StructField("identifier", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("infobox1_name", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
    T.StructField("date_modified", T.TimestampType()),
    T.StructField("n_chars", T.IntegerType()),
    T.StructField("infoboxes", INFOBOXES),
])

COUNTRY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("english", T.StringType()),
    T.StructField("french", T.StringType()),
])

REQUESTED_CITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

FEED_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CHANGE_META = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("offset", T.LongType()),
])

CHANGE_LENGTH = T.StructType([
    T.StructField("old", T.LongType()),
    T.StructField("new", T.LongType()),
])

WINDOW_COUNT = T.StructType([
    T.StructField("win_start", T.LongType()),
    T.StructField("win_end", T.LongType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
