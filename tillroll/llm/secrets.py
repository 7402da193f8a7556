"""Scan for secrets: fixed patterns, and character Markov models for the rest.

Patterns find assignments to secret names, access keys and long hexadecimal strings.
Other long tokens are compared under two Markov models of characters, one of random
strings and one of ordinary identifiers and words: a token that the first explains much
better (by the log-likelihood ratio) is reported as ``random``.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Characters that an assigned value has at least.
LEAST_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds of spans in their order.
KINDS = ("assign", "access", "hex", "random")
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Log-likelihood ratio from which on a token counts as random.
MIN_RATIO = 12.0
#: Spans that are gathered at a time; a longer list would be copied for each new one.
BLOCK = 500
#: Documents that ordinary words are taken from in training, at most.
SAMPLE_ROWS = 2_000
#: Pairs of characters that the overall frequencies weigh as much as.
SMOOTHING = 20

#: What the models tell apart: letters by case, any digit (as 0), any other character.
_CLASSES = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0"
_N = len(_CLASSES) + 1
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def _codes(token: Column) -> Column:
    """The class of each character, from 0 to ``_N`` - 1."""
    plain = F.translate(token, "123456789", "000000000")
    return F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(_CLASSES), c))


def _pairs(token: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    codes = _codes(token)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * _N + b)


#: How names of files, pages, variables and records are put together from words a, b and c (with
#: a capital: A, B, C). Any digit stands for all, and # for a hexadecimal identifier in groups.
IDENTIFIERS = (
    "a_b_c", "a-b-c", "/a/b/c", "aBC", "BCB", "A_A_A", "a=b/c",
    "a/2021/03/15/b-c", "a_2023-01-15_b_c", "A_20230115_143000_b", "/a/b3/c-2/a", "a10_b20/c", "12345678901234567890123", "#",
)


def _identifier() -> Column:
    """A token in one of the forms of ``IDENTIFIERS``, from the columns a, b and c."""
    digest = F.sha2(F.concat("a", "b", "c"), 256)
    groups = F.concat_ws("-", *[F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    values = {"a": F.lower("a"), "b": F.lower("b"), "c": F.lower("c"), "A": F.upper("a"), "B": F.initcap("b"), "C": F.initcap("c"), "#": groups}
    chosen = F.pmod(F.xxhash64("a", "b", "c"), F.lit(len(IDENTIFIERS)))
    return F.coalesce(*[F.when(chosen == i, F.concat(*[values.get(sign, F.lit(sign)) for sign in form])) for i, form in enumerate(IDENTIFIERS)])


def training_samples(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``token`` and ``random`` (the label): identifiers made of the words of ``rows`` documents
    at most, taken in the order of a hash, and as many digests in the usual spelling of
    keys, letters of both cases and digits."""
    # The lowest hashes are sought among twice as many rows as needed, not among all of them, so
    # the task that sorts them reads the same amount however large the table is.
    place, count = F.xxhash64("doc_id"), docs.agg(F.count("text")).first()[0]
    highest = min(2**63 - 1, 2 * rows * 2**64 // max(count, 1) - 2**63)
    texts = docs.where(F.col("text").isNotNull() & (place <= F.lit(highest).cast("long"))).select("doc_id", "text").orderBy(place, "doc_id").limit(rows).repartition(32)
    threes = F.regexp_extract_all("text", F.lit("(?:[A-Za-z]+[^A-Za-z]+){2}[A-Za-z]+"), 0)
    threes = texts.select(F.explode(threes).alias("three")).select(F.split("three", "[^A-Za-z]+").alias("w"))
    threes = threes.select(*[F.get("w", F.lit(i)).alias(name) for i, name in enumerate("abc")])
    ordinary = threes.select(_identifier().alias("token"), F.lit(False).alias("random"))
    keys = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    return ordinary.unionByName(docs.sparkSession.range(rows).select(keys.alias("token"), F.lit(True).alias("random")))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of character classes, random over ordinary,
    from labelled ``samples``. What follows a class is smoothed by what is frequent
    anywhere, so a pair that ordinary words lack counts by how rare its second class is."""
    counts = samples.select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()
    found = {(r.random, r.pair): r.n for r in counts}

    def shares(label: bool) -> list[float]:
        table = [[found.get((label, a * _N + b), 0) for b in range(_N)] for a in range(_N)]
        anywhere = [sum(column) + 0.5 for column in zip(*table)]
        total = sum(anywhere)
        return [(n + SMOOTHING * anywhere[b] / total) / (sum(row) + SMOOTHING) for row in table for b, n in enumerate(row)]

    return [math.log(a / b) for a, b in zip(shares(True), shares(False))]


def _ratio(token: Column, weights: list[float]) -> Column:
    table = F.lit([float(w) for w in weights])
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def _gathered(items: Column, kind: str, step) -> Column:
    """Goes through an array from left to right with a place ``at`` (from 0) and a list ``out`` of
    type ``kind``, as ``step`` changes them, and returns both. The list grows in blocks, so the
    time is in proportion to its length for all but huge ones."""
    none = F.array().cast(kind)

    def block(state: Column, some: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("out"))
        return F.aggregate(some, start, step, lambda new: F.struct(new["at"].alias("at"), F.concat(state["out"], new["out"]).alias("out")))

    def run(found: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")), lambda i: F.slice(found, i * BLOCK + 1, F.lit(BLOCK)))
        return F.aggregate(blocks, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out")), block)

    return F.get(F.transform(F.array(items), run), F.lit(0))


def _spans(text: Column, kind: str, pattern: str, accepted: Column | None = None) -> Column:
    """Matches of ``pattern`` from left to right with their places in code points. The text
    between the matches gives the places; ``accepted`` tells which matches stay (all)."""
    if accepted is None:
        accepted = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda _: F.lit(True))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"), accepted.alias("ok"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["ok"], F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(pattern), _gathered(pieces, _SPAN, step)["out"]).otherwise(F.array().cast(_SPAN))


def secret_spans(text: Column, weights: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """The spans (start, kind, end) of all secrets in ``text``, by start, then kind (its place
    in ``KINDS``). Places count code points and the end is exclusive; matches of one kind do
    not overlap. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), 2), lambda value: F.length(value) >= LEAST_ASSIGNED)
    judged = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), lambda token: _ratio(token, weights) >= min_ratio)
    return F.array_sort(F.concat(_spans(text, "assign", ASSIGN, assigned), _spans(text, "access", ACCESS), _spans(text, "hex", HEX), _spans(text, "random", TOKEN, judged)))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each part that ``spans`` cover replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit(mark))
        parts = F.when(span["start"] >= state["at"], F.array_append(state["parts"], part)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    def once(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.aggregate(found, start, step, finish)).otherwise(text)

    return F.get(F.transform(F.array(spans), once), F.lit(0))
