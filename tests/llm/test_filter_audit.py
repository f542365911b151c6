"""Filter interactions against plain Python, on made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from infolens.llm import filter_audit
from infolens.llm.filter_audit import Trie, filter_interactions, text_ranges

DOCS = "doc_id long, text string, source string, part string, n int, failed int"
LABELS = "doc_id long, quality int, toxic int, n int"


def interactions(docs: list[tuple], labels: dict) -> dict:
    """Every order applied to every document, one after the other."""
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)}
        failed.append((source or "", {f for f in tests if tests[f]}, labels.get(doc_id, (0, 0))))
    out = {}
    for part in {p for p, _, _ in failed}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(fails, marks) for p, fails, marks in failed if p == part]
            gone: list = []
            for step, f in enumerate(order, 1):
                hit = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                shapley[f] += len(hit)
                out[part, "".join(order), step] = [
                    len(left), len(hit), sum(f in x[0] for x in gone),
                    sum(fails == {f} for p, fails, _ in failed if p == part),
                    sum(m[0] == 1 for _, m in hit), sum(m[1] == 1 for _, m in hit)]
                gone += hit
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def made_up_docs() -> list[tuple]:
    """Texts with long common beginnings, copies, repeated rows, and rows without id, text or source."""
    rng = random.Random(8)
    header = "the same words stand at the beginning of very many texts " * 6
    texts = [None, "", " \n", "a", "ab", "abc", "ü" * 70, "Ab" * 60, header, header + "x"]
    for _ in range(40):
        body = " ".join(rng.choices(["No", "one", "tax", "é", "word", "line", "C", "#1"] + [str(k) for k in range(90)],
                                    k=rng.randint(40, 90)))
        texts.append(rng.choice(["", header]) + body)
    ids = rng.sample(range(500), 160)
    docs = [(i, rng.choice(texts), rng.choice([None, "", "web", "news"])) for i in ids]
    docs += [(None, texts[5], "web"), (None, texts[5], "web"), docs[0], docs[0], (docs[1][0], texts[11], "web")]
    return docs + [(1000 + k, texts[12], "hot") for k in range(200)]


@pytest.mark.parametrize("trie_chars", [0, 1 << 24])
def test_interactions_equal_plain_python(spark, monkeypatch, trie_chars):
    monkeypatch.setattr(filter_audit, "TRIE_CHARS", trie_chars)
    docs = made_up_docs()
    rng = random.Random(1)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in docs if i and rng.random() < .6}
    got = filter_interactions(
        spark.createDataFrame([(*d, "clash", 5, 5) for d in docs], DOCS).repartition(5),
        spark.createDataFrame([(i, *m, 1) for i, m in labels.items() for _ in range(2)], LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == interactions(docs, labels)


def test_no_documents(spark):
    assert filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []


def test_trie_holds_every_text():
    rng = random.Random(2)
    texts = {"".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(400)}
    trie = Trie()
    for text in texts:
        trie.node(text)[2] = text
    assert dict(trie.texts()) == {t: t for t in texts}


def test_common_beginnings_are_split(spark):
    texts = [("x" * 300 + f"{k:03d}",) for k in range(400)]
    cuts = text_ranges(spark.createDataFrame(texts, "text string"), "text", 8)
    places = [sum(c <= t for c in cuts) for t, in texts]
    assert max(places.count(p) for p in set(places)) < 120
