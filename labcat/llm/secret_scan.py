"""Secrets in text: fixed patterns, and a model of what random strings look like.

Everything is a Spark expression; nothing runs in Python on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.  Kinds are
# reported in this order where spans start together.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
# Spans found by the model alone.
MODEL_KIND = "random"
KINDS = tuple(kind for kind, *_ in PATTERNS) + (MODEL_KIND,)

# Characters the model tells apart; position 0 stands for all others.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(ALPHABET) + 1
# Weight of the single characters' shares, in pairs.
PRIOR = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ORDINARY = "[A-Za-z][A-Za-z_-]{7,}"
# Long arrays are summed and searched by blocks of 2 ** BLOCK_BITS entries.
BLOCK_BITS = 8


def labelled_strings(docs: DataFrame, id_col: str, text_col: str, sample_rows: int = 20_000) -> DataFrame:
    """Training strings from about ``sample_rows`` documents: ``value`` and ``random``.

    Ordinary ones are the longer words and identifiers of the texts.  Random
    ones are digests of the ids, written in hexadecimal and in base 64.
    """
    every = max(1, docs.count() // sample_rows)
    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0)
    digest = F.sha2(F.coalesce(F.col(id_col).cast("string"), F.lit("")), 256)
    made = sample.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("value"), F.lit(True).alias("random"))
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(ORDINARY), F.lit(0))
    return made.union(sample.select(F.explode(F.array_distinct(words)), F.lit(False)))


def train_transitions(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair: random strings against ordinary ones.

    ``samples`` has ``value`` and ``random``.  The counts come to the driver: at
    most one for each pair of characters and label.  A pair that was rarely seen is
    weighed by how often its second character was; without samples every ratio is 0.
    """
    pairs = samples.where(F.length("value") > 1).select(
        "random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: _pair(F.col("value"), i))).alias("pair"),
    )
    counts = {label: [0] * (STATES * STATES) for label in (True, False)}
    for random, pair, count in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair] += count

    def logs(own: list[int]) -> list[float]:
        share = [(sum(own[second::STATES]) + 1) / (sum(own) + STATES) for second in range(STATES)]
        rows = [own[first * STATES : (first + 1) * STATES] for first in range(STATES)]
        return [math.log((n + PRIOR * p) / (sum(row) + PRIOR)) for row in rows for n, p in zip(row, share, strict=True)]

    return [round(a - b, 4) for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]


def _pair(text: Column, place: Column) -> Column:
    def state(at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1)))

    return state(place) * STATES + state(place + 1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(values: Column) -> Column:
    """``values`` cut into blocks; no values give one empty block."""
    last = F.shiftright(F.greatest(F.size(values) - 1, F.lit(0)), BLOCK_BITS)
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, F.shiftleft(b, BLOCK_BITS) + 1, F.lit(1 << BLOCK_BITS)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda sum_, value: sum_ + value)


def _places(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as (start, end, kind, value), in characters; short ones are dropped after matching."""

    def matches(hits: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        return F.struct(hits.alias("hits"), values.alias("values"), gaps.alias("gaps"))

    def spans(found: Column) -> Column:
        steps = F.zip_with(found["gaps"], found["hits"], lambda gap, hit: gap + F.coalesce(F.length(hit), F.lit(0)))
        return _once(_blocks(steps), lambda blocks: _once(F.transform(blocks, _total), lambda sums: placed(found, blocks, sums)))

    def placed(found: Column, blocks: Column, sums: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            block = F.shiftright(i, BLOCK_BITS)
            inner = F.slice(F.get(blocks, block), F.lit(1), i - F.shiftleft(block, BLOCK_BITS))
            start = _total(F.slice(sums, F.lit(1), block)) + _total(inner) + F.get(found["gaps"], i)
            return F.struct(start.alias("start"), F.get(found["values"], i).alias("value"), hit.alias("hit"))

        long_enough = F.filter(F.transform(found["hits"], span), lambda s: F.length(s["value"]) >= least)
        return F.transform(
            long_enough,
            lambda s: F.struct(
                s["start"].alias("start"),
                (s["start"] + F.length(s["hit"])).alias("end"),
                F.lit(KINDS.index(kind)).alias("kind"),
                s["hit"].alias("value"),
            ),
        )

    # Most texts have no match: nothing else is looked for in them.
    some = F.filter(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda hits: F.size(hits) > 0)
    return F.flatten(F.transform(some, lambda hits: _once(matches(hits), spans)))


def scan_secrets(
    docs: DataFrame, transitions: list[float], text_col: str = "text", least_ratio: float = 1.0
) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind), to every row.

    ``kind`` is the place in ``KINDS``; positions count characters from 0, ends
    are exclusive, order is by start and kind.  A span of the model is a run of
    20 or more key characters, apart from all pattern spans, whose mean log
    ratio a character pair reaches ``least_ratio``.  Null and empty texts have no
    secrets.  A column that is already called ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.from_json(F.lit(json.dumps(transitions)), "array<double>")
    fixed = F.concat(*(_places(text, pattern, kind, group, least) for kind, pattern, group, least in PATTERNS))
    likely = _places(text, CANDIDATE, MODEL_KIND, 0, 20)

    def random(value: Column) -> Column:
        def score(states: Column) -> Column:
            after = F.slice(states, F.lit(2), F.length(value))
            ratios = F.zip_with(states, after, lambda first, second: F.get(table, first * STATES + second))
            return F.aggregate(ratios, F.lit(0.0), lambda sum_, ratio: sum_ + F.coalesce(ratio, F.lit(0.0)))

        states = F.transform(F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char))
        return _once(F.slice(states, F.lit(1), F.length(value)), score) >= least_ratio * (F.length(value) - 1)

    def meets(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (other["start"] < one["end"])

    def apart(blocks: Column) -> Column:
        def free(span: Column) -> Column:
            near = F.filter(blocks, lambda b: meets(b, span))
            return ~F.exists(near, lambda b: F.exists(b["spans"], lambda s: meets(s, span)))

        return F.filter("secrets.likely", lambda s: free(s) & random(s["value"]))

    def bounds(spans: Column) -> Column:
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.struct(F.get(spans, 0)["start"].alias("start"), end.alias("end"), spans.alias("spans"))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    found = docs.withColumn("secrets", F.struct(F.array_sort(plain(fixed)).alias("fixed"), likely.alias("likely")))
    free = _once(F.transform(_blocks(F.col("secrets.fixed")), bounds), apart)
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.fixed", plain(free))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        grown = F.when(span["start"] < state["end"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark)))
        return F.struct(grown.alias("out"), F.greatest(state["end"], span["end"]).alias("end"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["end"] + 1, F.length(text))))
    )
