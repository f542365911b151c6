"""Recent-change feed: typing messages, setting bad ones aside, windowed counts.

The transforms take and return DataFrames and work the same on a batch read
of stored messages and on a streaming source (file folder or topic).
"""
