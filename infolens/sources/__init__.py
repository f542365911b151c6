"""Readers and writers for the article dump, small reference tables and the change feed."""

from infolens.sources.tables import (
    read_articles, read_countries, read_requested_cities, read_feed_messages,
    read_table, write_table, write_single_csv, register_tables, table_path,
)
from infolens.sources.feed import feed_file_stream, topic_stream

__all__ = [
    "read_articles", "read_countries", "read_requested_cities", "read_feed_messages",
    "read_table", "write_table", "write_single_csv", "register_tables", "table_path",
    "feed_file_stream", "topic_stream",
]
