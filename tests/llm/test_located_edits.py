"""Edits located from fingerprints alone, against a comparison of the texts. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from infolens.llm.fingerprints import fingerprint, located_edits


def paragraphs(text):
    parts = [s for s in re.split(r"(?<=\n)\n+", text or "") if s]
    return [(i, j, p) for i, s in enumerate(parts, 1) for j, p in enumerate(re.split(r"(?<=\n)", s), 1) if p]


def test_located_edits_equal_a_comparison_of_texts(spark):
    rng = random.Random(11)
    text = lambda: "".join(rng.choice(["One. ", "two", "\n", "\n\n", "é|:,", "x" * 400]) for _ in range(rng.randint(0, 25)))
    pairs = [(text(), text()) for _ in range(60)] + [("a\nb\n\nc", "a\nB\n\nc"), ("same", "same"), (None, ""), ("", "x")]
    for old in [p[0] for p in pairs[:20]]:  # small edits leave most branches equal
        pairs.append((old, old + "\n\nend"))
        pairs.append((old + "\n\nend", old))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "section long, a string, b string").select(
        "section", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).withColumnRenamed("section", "id")
    expected = []
    for n, (old, new) in enumerate(pairs):
        known = {p for _, _, p in paragraphs(new)}
        expected += [(n, i, j) for i, j, p in paragraphs(old) if p not in known]
    assert sorted(map(tuple, located_edits(df, "id", "a", "b").collect())) == sorted(expected)
    assert (60, 1, 2) in expected


def test_nodes_are_digests_of_their_children(spark):
    md5 = lambda value: hashlib.md5(value.encode()).hexdigest()
    rng = random.Random(12)
    texts = ["", "\n", "\n\n\n", "a\n\nb\n\n\nc", "a\n\n\nb\n\nc", "x" * 400 + "! É?\n.\n\n" * 3] + [
        "".join(rng.choice(["One. ", "two", "\n", "\n\n", "é|:,/"]) for _ in range(20)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["text"]: r["f"] for r in df.select("text", fingerprint(F.col("text")).alias("f")).collect()}
    for text in texts:
        sections, nodes = {}, []
        for section, _, paragraph in paragraphs(text):
            leaves = [md5(p) for p in re.findall(r"[^\n.!?]{1,160}[.!?\n]*|[.!?\n]+", paragraph)]
            sections.setdefault(section, []).append((md5("".join(leaves)), "".join(leaf[:8] for leaf in leaves)))
        for parts in sections.values():
            below = ",".join(f"{node[:16]}/{leaves}" for node, leaves in parts)
            nodes.append((md5("".join(node for node, _ in parts)), below))
        gaps = "|".join(re.findall(r"(?<=\n)\n+", text))
        root = md5(md5("".join(node for node, _ in nodes)) + gaps)
        assert got[text] == root + "|" + "|".join(f"{node[:16]}:{below}" for node, below in nodes)
    assert len({f[:32] for f in got.values()}) == len(set(texts))
