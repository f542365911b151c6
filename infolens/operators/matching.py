"""Name matching against a reference dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infolens.operators.broadcast import checked_broadcast

NAMES_PER_BLOCK = 256


def prefix_candidates(df: DataFrame, key_col: str, reference: DataFrame, ref_col: str,
                      prefix: int = 4, carry: list[str] | None = None,
                      max_distance: int | None = None) -> DataFrame:
    """Pair each row of ``df`` with the reference names sharing the first
    ``prefix`` characters of its key (case- and accent-sensitive), with the
    edit distance between the lower-cased names in ``_distance``.

    This is an equi-join on the prefix block, not a cross join: a key meets
    only the reference names of its own block, so the pairs per key are
    bounded by the reference (a fixed dimension), which is broadcast after a
    size check. ``df`` is not shuffled. Reference columns come out as
    ``_ref`` and ``_carry_<name>``. With ``max_distance``, farther pairs are
    dropped (Spark's thresholded edit distance stops early on them).
    """
    carry = carry or []
    ref = reference.select(
        F.col(ref_col).alias("_ref"),
        F.substring(F.col(ref_col), 1, prefix).alias("_block"),
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
    ).where(F.col("_ref").isNotNull())
    keyed = df.where(F.col(key_col).isNotNull()).withColumn(
        "_block", F.substring(F.col(key_col), 1, prefix))
    left, right = F.lower(F.col(key_col)), F.lower(F.col("_ref"))
    pairs = keyed.join(checked_broadcast(ref), "_block").drop("_block")
    if max_distance is None:
        return pairs.withColumn("_distance", F.levenshtein(left, right))
    return (pairs.withColumn("_distance", F.levenshtein(left, right, max_distance))
            .where(F.col("_distance") >= 0))


def best_candidate(carry: list[str] | None = None) -> Column:
    """The candidate of least distance, ties to the smaller reference name."""
    return F.min(F.struct("_distance", "_ref", *[f"_carry_{c}" for c in carry or []]))


def nearest_by_prefix(keys: DataFrame, key_col: str, reference: DataFrame, ref_col: str,
                      prefix: int = 4, carry: list[str] | None = None,
                      max_distance: int | None = None) -> DataFrame:
    """Match each distinct key to the nearest reference name sharing its prefix.

    Among candidates (see :func:`prefix_candidates`) the lowest edit distance
    wins, ties going to the smaller reference name; keys with no candidate
    are dropped. Returns ``key_col, ref_col, distance`` plus the ``carry``
    columns of the reference.
    """
    carry = carry or []
    distinct_keys = keys.select(key_col).distinct()
    cands = prefix_candidates(distinct_keys, key_col, reference, ref_col, prefix, carry,
                              max_distance)
    best = cands.groupBy(key_col).agg(best_candidate(carry).alias("_best"))
    return best.select(
        key_col,
        F.col("_best._ref").alias(ref_col),
        F.col("_best._distance").alias("distance"),
        *[F.col(f"_best._carry_{c}").alias(c) for c in carry],
    )


def nearest_of_all(df: DataFrame, key_col: str, reference: DataFrame, ref_col: str,
                   carry: list[str] | None = None) -> DataFrame:
    """Add to each row the nearest of all reference names, however far, and its ``distance``.

    Names are compared lower-cased; ties go to the smaller name, then the smaller ``carry``
    columns. Without any name the added columns are NULL. ``df`` must hold distinct rows.

    The reference is cut into blocks of about ``NAMES_PER_BLOCK`` names, each one row. A key meets
    every block once and keeps one candidate of it, so the rows grow with the blocks, not
    with the names.
    """
    columns = [ref_col, *(carry or [])]
    names = reference.where(F.col(ref_col).isNotNull()).select(*columns).distinct()
    blocks = -(-names.count() // NAMES_PER_BLOCK) or 1
    blocked = names.groupBy(F.pmod(F.xxhash64(ref_col), F.lit(blocks)).cast("int").alias("_block")).agg(
        F.collect_list(F.struct(F.lower(ref_col).alias("_lower"), *columns)).alias("_names"))
    candidates = F.transform("_names", lambda n: F.struct(
        F.levenshtein(F.lower(key_col), n["_lower"]).alias("distance"), *[n[c].alias(c) for c in columns]))
    met = (df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .join(checked_broadcast(blocked), "_block", "left"))
    best = met.groupBy(*df.columns).agg(F.min(F.array_min(candidates)).alias("_best"))
    return best.select(*df.columns, *[F.col(f"_best.{c}").alias(c) for c in [*columns, "distance"]])


def translate(df: DataFrame, on: str, reference: DataFrame, ref_col: str, out_col: str,
              out_name: str) -> DataFrame:
    """Replace ``on`` by the reference's ``out_col`` where ``on`` equals ``ref_col``
    exactly; rows without a match are dropped (an inner join against a
    size-checked broadcast of the reference)."""
    ref = reference.select(F.col(ref_col).alias("_ref"), F.col(out_col).alias("_out"))
    joined = df.join(checked_broadcast(ref), F.col(on) == F.col("_ref"), "inner")
    cols = [F.col("_out").alias(out_name) if c == on else F.col(c) for c in df.columns]
    return joined.select(*cols)


def best_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order`` (which should end with a
    tie-break). Spark plans the rank-1 filter as a per-group limit before the
    shuffle, so each task forwards at most one row per group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
