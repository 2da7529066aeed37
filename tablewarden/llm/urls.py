"""URL filters: allow and block rules, and a classifier on segmented names for the rest.

Host names run words together.  Every piece of a name that the dictionary holds is found by a join,
and Viterbi's algorithm picks the split of highest probability under word frequencies.  A
multinomial naive Bayes model, counted from the urls that the rules decide, scores the words of
host and path.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tablewarden.llm.components import checkpointed

#: No name in a host is longer, so no longer word can be part of one.
LONGEST_WORD = 63
#: Natural log probability of a letter outside every known word.
UNKNOWN_LETTER = -12.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path after the first ``://``; both empty without one."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the url, or null."""

    def fits(rule: str) -> Column:
        site, _, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return reduce(lambda found, rule: F.coalesce(found, F.when(fits(rule), F.lit(rule))), ordered, F.lit(None).cast("string"))


def page_text(html: Column) -> Column:
    """What a page says, title included: ``html`` without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def word_counts(text: Column, docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often ``docs`` use each word of letters in ``text``."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


@F.pandas_udf(ArrayType(StringType()))
def _best_split(names: pd.Series, pieces: pd.Series) -> pd.Series:
    out = []
    for name, own in zip(names, pieces, strict=True):
        ways: dict[int, list[tuple[int, float]]] = {}
        for piece in own if own is not None else []:
            ways.setdefault(piece["start"] + piece["size"], []).append((piece["size"], piece["score"]))
        best, size = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, length = max([(best[end - 1] + UNKNOWN_LETTER, 0), *((best[end - n] + s, n) for n, s in ways.get(end, []))])
            best.append(score)
            size.append(length)
        words, end, loose = [], len(name), ""
        while end:
            if size[end]:
                words += [loose] * bool(loose) + [name[end - size[end] : end]]
                loose, end = "", end - size[end]
            else:
                loose, end = name[end - 1] + loose, end - 1
        out.append(np.array([*([loose] if loose else []), *reversed(words)], dtype=object))
    return pd.Series(out)


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name`` and ``words``: the most probable split of each distinct ``name``.

    ``words`` has ``word`` and ``n``.  Letters that no known word covers stay together as one piece.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    names = names.select("name").where("name <> ''").distinct()
    starts = F.sequence(F.lit(0), F.length("name") - 1)
    pieces = names.select("name", F.explode(starts).alias("start")).select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start")))).alias("size"))
    pieces = pieces.withColumn("word", F.col("name").substr(F.col("start") + 1, F.col("size")))
    scored = pieces.join(words, "word").withColumn("score", F.log(F.col("n") / total))
    found = scored.groupBy("name").agg(F.collect_list(F.struct("start", "size", "score")).alias("pieces"))
    return names.join(found, "name", "left").select("name", _best_split("name", "pieces").alias("words"))


def judge_urls(pages: DataFrame, rules: dict[str, str], words: DataFrame) -> DataFrame:
    """``pages`` with ``judged``: ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``pages`` has ``url``; a column named ``judged`` is replaced and all others stay.  ``rules`` maps
    ``host/path`` to a verdict; the longest that covers a url decides it.  For all other urls the
    classifier decides, null urls and those without ``://`` included; they have no words and get the
    verdict that is more frequent among urls that rules decide, or allow if there are none.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    rule = matching_rule(F.col("judged.host"), F.col("judged.path"), rules)
    parsed = parsed.withColumn("judged", F.col("judged").withField("rule", rule))
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    urls = checkpointed(parsed.groupBy("judged.host", "judged.path", "judged.rule").agg(F.count("*").alias("n")).withColumn("known", ruled))

    labels = urls.select("host", F.explode(F.regexp_extract_all("host", F.lit(r"\p{L}+"), F.lit(0))).alias("name")).distinct()
    parts = segment_names(labels, words)
    hosts = labels.join(parts, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), F.lit(0))
    tokens = urls.join(hosts, "host", "left").withColumn("token", F.explode(F.concat(F.coalesce("host_words", F.array().cast("array<string>")), F.transform(in_path, lambda w: F.concat(F.lit("/"), w)))))
    tokens = checkpointed(tokens.select("host", "path", "known", "n", "token"))

    of = lambda verdict: F.coalesce(F.sum(F.when(F.col("known") == verdict, F.col("n"))), F.lit(0))
    allowed, blocked = urls.agg(of("allow"), of("block")).first()
    counts = tokens.groupBy("token").agg(of("allow").alias("allow"), of("block").alias("block"))
    n_allow, n_block, distinct = counts.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0)), F.count("*")).first()
    lean = F.log((F.col("block") + 1) / (n_block + distinct + 1)) - F.log((F.col("allow") + 1) / (n_allow + distinct + 1))
    start = math.log((blocked + 1) / (allowed + 2))
    scores = tokens.where("known is null").join(counts.select("token", lean.alias("lean")), "token").groupBy("host", "path").agg(F.sum("lean").alias("lean"))
    scores = scores.select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.col("lean").alias("__lean"))
    joined = parsed.join(scores, (F.col("judged.host") == F.col("__host")) & (F.col("judged.path") == F.col("__path")), "left")
    guess = F.when(F.coalesce("__lean", F.lit(0.0)) + start > 0, "block").otherwise("allow")
    decided = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("judged.rule"))
    return joined.withColumn("judged", F.col("judged").withField("verdict", F.coalesce(decided, guess))).drop("__host", "__path", "__lean")
