"""Document fingerprints: a Merkle tree over a text's sections, paragraphs and pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.llm.columns import let

# Pieces are the leaves: sentences, cut after PIECE characters if longer.
PIECE = 160
_PIECES = rf"[^\n.!?]{{1,{PIECE}}}[.!?\n]*|[.!?\n]+"
# A section is text up to and including a run of blank lines.
_SECTIONS = r"(?<=\n)\n+"
# Hex digits that a fingerprint shows of a leaf's and of an inner node's digest.
LEAF_DIGITS, NODE_DIGITS = 8, 16


def _parent(children: Column) -> Column:
    """A node's digest, from the whole digests of its children."""
    return F.md5(F.array_join(children, ""))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``root|section|section...``.

    A section is ``node:paragraph,paragraph...``, a paragraph ``node/leaves``. Leaves are digests of
    pieces of text, each inner node is the digest of its children's, and the root also covers
    the blank lines between sections. So equal texts have equal fingerprints and
    different texts different roots. Nodes show 16 hex digits and leaves eight.
    Comparing two fingerprints from the root down shows the paragraphs and
    pieces that differ. Null counts as empty; an empty text is a root without sections.
    """
    def paragraph(part: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(part, F.lit(_PIECES), 0), F.md5)
        return let(pieces, lambda leaves: F.struct(
            _parent(leaves).alias("node"),
            F.array_join(F.transform(leaves, lambda leaf: F.left(leaf, F.lit(LEAF_DIGITS))), "").alias("below")))

    def section(part: Column) -> Column:
        parts = F.filter(F.split(part, r"(?<=\n)"), lambda p: p != "")
        return let(F.transform(parts, paragraph), lambda nodes: F.struct(
            _parent(nodes["node"]).alias("node"), shown(nodes, "/", ",").alias("below")))

    def shown(nodes: Column, mark: str, between: str) -> Column:
        return F.array_join(F.transform(nodes, lambda n: F.concat(
            F.left(n["node"], F.lit(NODE_DIGITS)), F.lit(mark), n["below"])), between)

    body = F.coalesce(text, F.lit(""))
    sections = F.transform(F.filter(F.split(body, _SECTIONS), lambda s: s != ""), section)
    gaps = F.array_join(F.regexp_extract_all(body, F.lit(_SECTIONS), 0), "|")
    return let(sections, lambda nodes: F.concat(
        F.md5(F.concat(_parent(nodes["node"]), gaps)), F.lit("|"), shown(nodes, ":", "|")))


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1.

    The common leaves are counted once per distinct digest and divided by the larger
    fingerprint's count. Fingerprints with equal roots give 1.
    """
    def leaves(value: Column) -> Column:
        inner = rf"^[0-9a-f]{{32}}\||[0-9a-f]{{{NODE_DIGITS}}}[:/]"
        return F.array_distinct(F.regexp_extract_all(
            F.regexp_replace(value, inner, ""), F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), 0))

    def share(a: Column, b: Column) -> Column:
        most = F.greatest(F.size(a), F.size(b))
        return F.when(most > 0, F.size(F.array_intersect(a, b)) / most).otherwise(0.0)

    return F.when(left == right, 1.0).otherwise(
        let(leaves(left), lambda a: let(leaves(right), lambda b: share(a, b)))).cast("double")


def located_edits(df: DataFrame, key: str, left: str, right: str) -> DataFrame:
    """Where the text behind fingerprint ``left`` differs from that behind ``right``.

    One row per paragraph of the left text that the right one lacks: ``key``, ``section`` and
    ``paragraph``, both counted from 1. Only sections whose nodes differ are looked into, and none
    of a pair with equal roots. ``key`` identifies a pair and is never null; a null
    fingerprint has no paragraphs. Swap the two to find what the right text has gained.
    """
    differing = df.where(~F.col(left).eqNullSafe(F.col(right)))

    def sections(column: str) -> DataFrame:
        found = differing.select(F.col(key).alias("_key"), F.posexplode(F.split(column, r"\|")).alias("section", "_s"))
        # The first part is the root; an empty text has an empty one after it.
        return found.where("section > 0 AND _s <> ''").select(
            "_key", "section", F.substring_index("_s", ":", 1).alias("_node"),
            F.transform(F.split(F.substring_index("_s", ":", -1), ","),
                        lambda p: F.substring_index(p, "/", 1)).alias("_paragraphs"))

    old, new = sections(left), sections(right)
    lone = old.join(new.select("_key", "_node"), ["_key", "_node"], "left_anti").select(
        "_key", "section", F.posexplode("_paragraphs").alias("_p", "_paragraph"))
    known = new.select("_key", F.explode("_paragraphs").alias("_paragraph"))
    return lone.join(known, ["_key", "_paragraph"], "left_anti").select(
        F.col("_key").alias(key), "section", (F.col("_p") + 1).alias("paragraph"))
