"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension or id list larger than this is joined by shuffle instead.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    A row's size is that of its JSON text. The check looks at no more than ``max_rows + 1`` rows
    and moves only their sizes, so it stays cheap even when the input is large. Beyond
    either bound the frame is returned as is and Spark plans a shuffle join (AQE may
    still switch to broadcast at run time from measured sizes).
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    rows, size = df.select(row_bytes.alias("size")).limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum("size")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
