"""Mixing sources to target weights: token budgets for a tree of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infolens.llm.columns import WORD
from infolens.session import checkpoint_root

# Documents of a leaf are drawn in the order of a seeded hash; its leading bits cut
# that order into this many ranges, so no window has to hold a whole leaf.
RANGES = 1024


def _water_fill(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Divide what each parent has (``_above``) among its children by ``weight``, none above
    its ``supply``.

    With children in order of supply per weight, the ones that run short come first
    and take all they have; the rest share what remains by weight. So a
    shortage goes to the siblings, and leaves the parent only when all are exhausted.
    """
    order = Window.partitionBy(*parent).orderBy("_ratio", name)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("_above") - F.coalesce(F.sum("supply").over(before), F.lit(0))
    share = F.greatest(left, F.lit(0.0)) * F.col("weight") / F.sum("weight").over(after)
    # The level at which the water stands is set by the first child that is not exhausted.
    level = F.when(F.col("_share") < F.col("supply"), F.col("_share") / F.col("weight"))
    ranked = (nodes.withColumn("_ratio", F.col("supply") / F.col("weight"))
              .withColumn("_share", share))
    first_level = F.first(level, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranked.withColumn("_level", first_level)
            .withColumn("budget", F.when(F.col("_level").isNull(), F.col("supply").cast("double"))
                        .otherwise(F.least(F.col("supply").cast("double"),
                                           F.col("_level") * F.col("weight"))))
            .drop("_ratio", "_share", "_level"))


def _weighted(nodes: DataFrame, node: list[str], weights: DataFrame | None) -> DataFrame:
    """Add each node's ``weight``, which is 1 unless ``weights`` has a positive one for its path."""
    if weights is None:
        return nodes.withColumn("weight", F.lit(1.0))
    given = (weights.select(F.col("path").alias("_path"), F.col("weight").cast("double"))
             .where("weight > 0").dropDuplicates(["_path"]))
    return (nodes.withColumn("_path", F.concat_ws("/", *node)).join(given, "_path", "left")
            .fillna({"weight": 1.0}).drop("_path"))


def whole_total(supply: DataFrame, levels: list[str], weights: DataFrame | None,
                max_epochs: int) -> float:
    """The least total with which :func:`leaf_budgets` gives every leaf at least all its tokens.

    From the leaves up, the child that has most for its weight sets the level for its
    siblings, and a parent needs what its children then take.
    """
    tree = supply.select(*levels, F.col("tokens").cast("double").alias("least"),
                         (F.col("tokens") * max_epochs).cast("double").alias("supply"))
    for k in reversed(range(len(levels))):
        parent = levels[:k]
        level = F.max(F.col("least") / F.col("weight")).over(Window.partitionBy(*parent))
        tree = (_weighted(tree, levels[:k + 1], weights).withColumn("_level", level)
                .groupBy(*parent).agg(
                    F.sum(F.least("supply", F.col("_level") * F.col("weight"))).alias("least"),
                    F.sum("supply").alias("supply")))
    return tree.first()["least"] or 0.0


def leaf_budgets(supply: DataFrame, levels: list[str], weights: DataFrame | None,
                 total: float, max_epochs: int) -> DataFrame:
    """Token budget of each leaf of the source tree: ``levels..., tokens, budget``.

    ``supply`` has one row per leaf with its ``tokens``. ``weights`` has ``path`` (values
    of the levels from the top, joined by ``/``) and ``weight``; a node without a
    positive one has weight 1. ``total`` is divided from the root down. No leaf gets
    more than ``max_epochs`` times its tokens; what it lacks goes to its
    siblings first, then to its parent's siblings, and so on. Levels hold no nulls.
    """
    tree = supply.withColumn("budget", F.lit(float(total)))
    for k in range(len(levels)):
        parent, node = levels[:k], levels[:k + 1]
        nodes = tree.groupBy(*node, "budget").agg((F.sum("tokens") * max_epochs).alias("supply"))
        nodes = _weighted(nodes, node, weights)
        filled = _water_fill(nodes.withColumnRenamed("budget", "_above"), parent, levels[k])
        tree = tree.drop("budget").join(filled.select(*node, "budget"), node)
    return tree.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: list[str], total_share: float | None = 0.5,
                weights: DataFrame | None = None, max_epochs: int = 2, seed: int = 0,
                text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``n_tokens`` and ``copies`` (how often training takes the document) to documents.

    ``levels`` names the columns of the source tree from the top; null is a value of
    its own, equal to empty text. The budget is ``total_share`` of all tokens (words)
    and is divided as :func:`leaf_budgets` says. Without a ``total_share`` it is the least that
    takes every document with words at least once. Each leaf repeats its documents for whole
    epochs, and the last epoch takes documents in the order of a seeded hash while
    the tokens before them are below what remains. A leaf therefore exceeds its
    budget by less than one document. Documents without words are never taken. Columns
    of the new names are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("n_tokens", "copies")
    keys = [f"_level{k}" for k in range(len(levels))]
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k)
             for k, c in zip(keys, levels)]
    order = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    tokens = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("*", *named, tokens.alias("n_tokens"), order.alias("_order"))

    narrow = (rows.select(*keys, "n_tokens", "_order").where("n_tokens > 0")
              .withColumn("_range", _range_of(F.col("_order"))).checkpoint())
    ranges = narrow.groupBy(*keys, "_range").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    supply = ranges.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    if total_share is None:
        total = whole_total(supply, keys, weights, max_epochs)
    else:
        total = (supply.agg(F.sum("tokens")).first()[0] or 0) * total_share
    budgets = leaf_budgets(supply, keys, weights, total, max_epochs)
    epochs = budgets.select(
        *keys, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_epochs"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens"))
        .alias("_rest"))

    # The range in which a leaf's last epoch ends, then the document in it.
    running = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ends = (ranges.withColumn("_before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
            .join(epochs, keys)
            .where((F.col("_before") < F.col("_rest"))
                   & (F.col("_before") + F.col("tokens") >= F.col("_rest"))))
    within = Window.partitionBy(*keys, "_range").orderBy("_order").rangeBetween(
        Window.unboundedPreceding, -1)
    last = (narrow.join(ends.select(*keys, "_range", "_before", "_rest"), [*keys, "_range"])
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("n_tokens").over(within),
                                                              F.lit(0)))
            .where("_sum < _rest").groupBy(*keys).agg(F.max("_order").alias("_last")))
    plan = epochs.join(last, keys, "left").select(*keys, "_epochs", "_last").checkpoint()

    copies = F.col("_epochs") + F.coalesce((F.col("_order") <= F.col("_last")).cast("int"), F.lit(0))
    taken = F.when(F.col("n_tokens") > 0, F.coalesce(copies, F.lit(0))).otherwise(0)
    return (rows.join(plan, keys, "left").withColumn("copies", taken.cast("int"))
            .drop(*keys, "_order", "_epochs", "_last"))


def _range_of(order: Column) -> Column:
    """The order's leading bits, as a number that rises with it."""
    return F.shiftright(order, 64 - RANGES.bit_length() + 1).cast("int")
