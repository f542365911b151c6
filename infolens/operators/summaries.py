"""Distribution summaries of a numeric measure per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUARTILE_ACCURACY = 10_000


def approx_quartiles(c: str, accuracy: int = QUARTILE_ACCURACY) -> Column:
    """Lower and upper quartile as one sketch: an array ``[q1, q3]`` of observed values.

    A mergeable quantile sketch keeps partial aggregation and bounded state
    per group, whatever the group's size.
    """
    return F.percentile_approx(F.col(c), [0.25, 0.75], accuracy)


def exact_quantile(c: str, p: float) -> Column:
    """Observed value at ascending rank ceil(p * n) (``percentile_disc``)."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)")


def duration_summary(c: str, with_mean: bool = True, with_median: bool = False,
                     exact: bool = False) -> list[Column]:
    """``n_movies, dur_q1, dur_q3, max_duration, min_duration`` [``, avg_duration``]
    [``, median_duration``] for an integer measure. Quartiles come from the
    sketch, or with ``exact`` from ``percentile_disc`` (a value-count map per
    group, exact but larger state for wide domains)."""
    if exact:
        q1, q3 = exact_quantile(c, 0.25), exact_quantile(c, 0.75)
    else:
        q = approx_quartiles(c)
        q1, q3 = q.getItem(0), q.getItem(1)
    cols = [
        F.count(F.lit(1)).alias("n_movies"),
        q1.cast("int").alias("dur_q1"),
        q3.cast("int").alias("dur_q3"),
        F.max(c).cast("int").alias("max_duration"),
        F.min(c).cast("int").alias("min_duration"),
    ]
    if with_mean:
        cols.append(F.avg(c).alias("avg_duration"))
    if with_median:
        cols.append(F.median(c).cast("double").alias("median_duration"))
    return cols
