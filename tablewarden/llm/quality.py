"""Text quality rules in a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order of the rules changes the work but not
the verdict.  Cost and rejections of each rule are estimated on a sample, and the rules that reject
most for their cost run first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.expressions import WORD, bind, words

WINDOW = 8
SAMPLE_ROWS = 2_000
SYMBOLS = "[#*$%&|<>]"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def default_rules(text: Column) -> dict[str, Column]:
    """Rules by name; each is true for a text that it rejects, and never null."""
    text = F.coalesce(text, F.lit(""))
    total = _count(text, WORD)
    return {
        "symbols": _count(text, SYMBOLS) * 2 > total,
        "shouting": _count(text, r"\b\p{Lu}{2,}\b") * 2 > total,
        "long_words": _count(text, r"[^\x20\x09-\x0D]{40}") * 10 > total,
        "few_letters": F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) * 2 < F.length(text),
    }


def cascade_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejections per second over at most ``sample_rows`` rows of ``docs``."""
    sample = docs.sample(0.1, seed=7).limit(sample_rows).persist()
    try:
        rows = sample.count()
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            gain[name] = (rejected + 0.5) / (rows + 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def rejected_by(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the row, else null; later rules are not computed."""
    found = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        found = found.when(rules[name], F.lit(name))
    return found


def _repeated_words(terms: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        same = lambda all_, x, k: x["h"].eqNullSafe(F.get(all_, k - 1)["h"]) | x["h"].eqNullSafe(F.get(all_, k + 1)["h"])
        twice = bind(placed, lambda all_: F.sort_array(F.transform(F.filter(all_, lambda x, k: same(all_, x, k)), lambda x: x["k"])))
        gain = lambda starts, x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW)))
        return bind(twice, lambda starts: F.aggregate(F.transform(starts, lambda x, k: gain(starts, x, k)), F.lit(0), lambda a, b: a + b))

    hashed = F.transform(terms, lambda w: F.xxhash64(w))
    windows = bind(hashed, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda k: F.xxhash64(F.slice(h, k, WINDOW))))
    found = bind(windows, lambda all_: F.when(F.size(F.array_distinct(all_)) < F.size(all_), covered(all_)).otherwise(0))
    return F.when(F.size(terms) > WINDOW, found).otherwise(0)


def measures(text: Column) -> Column:
    """Word and line counts of a text as one struct; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    repeats = bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeats.cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """``docs`` with ``quality``: the measures, ``base_failed``, ``rejected_by`` and ``kept``.

    ``docs`` has ``text``; a column named ``quality`` is replaced and all others stay.  A text fails
    at once if it has fewer than ``min_words`` words or more than ``max_repeated_percent`` of them in
    repeated windows; else the cascade of :func:`default_rules` decides.  Null and empty texts
    fail.  Every row is judged by its text alone, so repeated rows get equal verdicts.
    """
    rules = default_rules(F.col("text"))
    order = cascade_order(docs.select("text"), rules)
    few = lambda m: m["n_words"] < min_words
    repeated = lambda m: m["n_repeat_words"] * 100 > m["n_words"] * max_repeated_percent
    judged = bind(measures(F.col("text")), lambda m: m.withField("base_failed", few(m) | repeated(m)))
    judged = bind(judged, lambda m: m.withField("rejected_by", F.when(~m["base_failed"], rejected_by(rules, order))))
    return docs.withColumn("quality", bind(judged, lambda m: m.withField("kept", ~m["base_failed"] & m["rejected_by"].isNull())))
