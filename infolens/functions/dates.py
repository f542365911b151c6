"""Date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_label(ts: str | Column) -> Column:
    """``YYYY-Qn`` of a timestamp in the session time zone (UTC for these jobs);
    the empty string when the timestamp is NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    label = F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))
    return F.coalesce(label, F.lit(""))
