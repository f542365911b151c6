"""Secret scan: credential patterns, and random-looking strings found by entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infolens.llm.columns import let, with_computed

# Each pattern with the length its match (for assign: its second group) must have.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_MIN = 12
# These two kinds match whole runs of characters, so a minimum length inside the
# pattern finds the same spans as dropping short matches afterwards. The
# lookbehind spares a new attempt at every character of a short run.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}"

# Candidate strings for the entropy test; those without a digit and a letter are
# left out through ALLOWED.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that a window must exceed, by the characters the candidate uses.
# A window of 20 characters holds at most log2(20) = 4.32 bits.
ENTROPY_LIMITS = {"hex": 2.9, "single_case": 3.5, "mixed": 3.7}
# Strings that may look random but are no secrets: UUIDs, named digests, and strings of only
# digits or only letters, since long words and paths have as much entropy.
ALLOWED = (r"(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|^sha(1|256|512)-"
           r"|^[0-9_/=+-]*$|^[a-z_/=+-]*$")
# Placeholders and runs of the alphabet or the digits. They clear only the windows they touch.
FILLER = r"(?i)example|placeholder|xxxx|abcdefgh|0123456789|1234567890"

SPAN = "array<struct<kind: string, start: int, end: int, text: string>>"
# Long arrays are handled in blocks, since appending to an array copies it.
BLOCK = 256


def blocks(array: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; an empty one has no blocks."""
    starts = F.when(F.size(array) > 0, F.sequence(F.lit(1), F.size(array), F.lit(BLOCK)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(array, i, BLOCK))


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches, in code points, end exclusive.

    The gaps between matches and the matches themselves alternate, so their
    running lengths give every position.
    """
    def positions(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("text"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + pair["gap"]
            end = begin + F.length(pair["text"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                            pair["text"].alias("text"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        def add_block(state: Column, block: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("out"))
            return let(F.aggregate(block, start, step), lambda done: F.struct(
                done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")))

        matched = F.slice(pairs, 1, F.size(found))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
        return F.aggregate(let(matched, blocks), none, add_block, lambda state: F.flatten(state["out"]))

    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.when(F.regexp_like(text, F.lit(pattern)), let(found, positions)) \
        .otherwise(F.array().cast(SPAN))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    The window slides by one character: one count falls, one rises, and the sum
    of ``c * log2(c)`` over the counts follows from those two alone.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def scan(chars: Column) -> Column:
        return let(F.array_distinct(chars), lambda alphabet: slide(chars, alphabet))

    def slide(chars: Column, alphabet: Column) -> Column:
        first = F.slice(chars, 1, window)
        counts = F.transform(alphabet, lambda a: F.size(F.filter(first, lambda c: c == a)))
        total = F.aggregate(F.transform(counts, weight), F.lit(0.0), lambda s, x: s + x)
        zero = F.struct(counts.alias("counts"), total.alias("sum"), total.alias("least"))

        def step(state: Column, i: Column) -> Column:
            gone = F.array_position(alphabet, F.get(chars, i - 1)).cast("int") - 1
            come = F.array_position(alphabet, F.get(chars, i + window - 1)).cast("int") - 1
            c_gone, c_come = F.get(state["counts"], gone), F.get(state["counts"], come)
            moved = F.when(gone == come, state["sum"]).otherwise(
                state["sum"] - weight(c_gone) + weight(c_gone - 1)
                - weight(c_come) + weight(c_come + 1))
            counts = F.transform(state["counts"], lambda c, k: c
                                 - (k == gone).cast("int") + (k == come).cast("int"))
            return let(moved, lambda s: F.struct(counts.alias("counts"), s.alias("sum"),
                                                 F.least(state["least"], s).alias("least")))

        moves = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)) \
            .otherwise(F.array().cast("array<int>"))
        return F.aggregate(moves, zero, step,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return let(F.split(text, ""), scan)


def _entropy_limit(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit("^[0-9a-fA-F_-]+$")), ENTROPY_LIMITS["hex"]) \
        .when((F.lower(text) == text) | (F.upper(text) == text), ENTROPY_LIMITS["single_case"]) \
        .otherwise(ENTROPY_LIMITS["mixed"])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``entropy_spans`` to documents.

    Both are arrays of ``(kind, start, end, text)``, positions in code points
    with an exclusive end. ``pattern_spans`` holds matches of the kinds
    ``assign``, ``access`` and ``hex``, by start and then in that order.
    ``entropy_spans`` holds further strings whose best window exceeds its
    class's limit, unless they are on the allow-list or lie within a pattern
    match. Windows that touch a placeholder do not count. Null and empty texts have no spans. Rows are
    independent of each other and nothing is shuffled. Columns of the new names are replaced.
    """
    docs = docs.drop("pattern_spans", "entropy_spans", "_candidates")
    body = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(match_spans(body, ASSIGN, "assign"), lambda s: F.length(
        F.regexp_extract(s["text"], ASSIGN, 2)) >= ASSIGN_MIN)
    order = {"assign": 0, "access": 1, "hex": 2}

    def by_place(a: Column, b: Column) -> Column:
        def rank(s: Column) -> Column:
            return s["start"] * 4 + F.when(s["kind"] == "assign", order["assign"]).when(
                s["kind"] == "access", order["access"]).otherwise(order["hex"])
        return rank(a) - rank(b)

    def in_order(found: Column) -> Column:
        return F.when(F.size(found) > 1, F.array_sort(found, by_place)).otherwise(found)

    found = F.concat(assign, match_spans(body, ACCESS, "access"), match_spans(body, HEX, "hex"))

    def random_looking(candidates: Column, base: Column) -> Column:
        def has_random_part(s: Column) -> Column:
            return F.exists(F.split(s["text"], FILLER, -1), lambda part: (
                F.length(part) >= WINDOW) & ~F.regexp_like(part, F.lit(ALLOWED))
                & (peak_entropy(part) > _entropy_limit(s["text"])))

        def judge(block: Column) -> Column:
            first, last = F.get(block, 0)["start"], F.element_at(block, -1)["end"]
            near = F.filter(base, lambda b: (b["start"] < last) & (first < b["end"]))
            return let(near, lambda spans: F.filter(block, lambda s: ~F.regexp_like(s["text"], F.lit(ALLOWED))
                                                    & ~F.exists(spans, lambda b: (b["start"] <= s["start"])
                                                                & (s["end"] <= b["end"])) & has_random_part(s)))

        return F.flatten(F.transform(blocks(candidates), judge))

    marked = with_computed(docs, pattern_spans=let(found, in_order),
                           _candidates=match_spans(body, CANDIDATE, "entropy"))
    return with_computed(marked, entropy_spans=random_looking(
        F.col("_candidates"), F.col("pattern_spans"))).drop("_candidates")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
