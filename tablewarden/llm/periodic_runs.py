"""Stretches of text that repeat a few words over and over, and texts without the repetitions.

A run is a stretch whose words equal the ones ``period`` places before them.  Seen as a table of words
against lags, it is a diagonal: each word whose earlier occurrence lies that far back adds one to the
match length of its lag, and a diagonal that ends long enough is a run.

The table stays sparse.  Short lags are compared word by word.  For longer ones a word is looked up
together with the words that follow it, as many as the lag has or up to twice as many.  Inside a run such
a group of words was seen last exactly one period earlier, so only its latest earlier occurrence counts.
Only groups that occur twice are looked up again with the next, doubled size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.shingles import mix
from tablewarden.llm.texts import map_texts

MIN_WORDS = 6
MIN_PERIODS = 4
DIRECT_LAGS = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _long_enough(length: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    return length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)


def _short_lags(words: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Runs with periods up to ``DIRECT_LAGS``: rows of start, length and period."""
    found = []
    for lag in range(1, DIRECT_LAGS + 1):
        if len(words) <= lag:
            break
        same = np.zeros(len(words) - lag + 2, dtype=np.int8)
        same[1:-1] = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
        good = _long_enough(lengths, lag)
        found.append(np.stack([starts[good], lengths[good], np.full(good.sum(), lag)], axis=1))
    return found


def _long_lags(words: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Runs with longer periods.  ``ends`` says for each word where its text ends."""
    found, groups, size = [], words.view(np.uint64), 1
    live = np.arange(len(words))
    while len(live):
        if len(groups) <= size:
            break
        groups = mix(groups[:-size] * _FACTOR + groups[size:])
        size *= 2
        if size <= DIRECT_LAGS:
            continue
        live = live[live + size <= ends[live]]
        own = groups[live]
        order = np.argsort(own, kind="stable")
        at, own = live[order], own[order]
        again = (own[1:] == own[:-1]) & (owner[at[1:]] == owner[at[:-1]])
        lags = at[1:] - at[:-1]
        cells = again & (lags <= size) & (lags > size // 2)
        place, lag = at[1:][cells], lags[cells]
        by_place = np.argsort(place)
        place, lag = place[by_place], lag[by_place]
        breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(lag) != 0)) + 1
        if len(place):
            first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(place)]]) - 1
            period = lag[first]
            length = place[last] - place[first] + size + period
            good = _long_enough(length, period)
            found.append(np.stack([place[first] - period, length, period], axis=1)[good])
        twice = np.zeros(len(at), dtype=bool)
        twice[1:] |= again
        twice[:-1] |= again
        live = np.sort(at[twice])
    return found


def find_runs(words: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Start, length and smallest period of every run, by start and then period.

    ``words`` are 64-bit hashes of the words of several texts in a row, ``counts`` the number of each
    text's words.  No run crosses from one text into the next.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)[owner]
    runs = np.concatenate([np.zeros((0, 3), dtype=np.int64), *_short_lags(words, owner), *_long_lags(words, owner, ends)])
    # A multiple of a period matches over the same stretch; the smallest one names the run.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    split = [text.split() for text in texts]
    counts = [len(words) for words in split]
    limits = np.cumsum([0, *counts])
    hashed = np.fromiter((hash(word) for words in split for word in words), dtype=np.int64, count=int(limits[-1]))
    runs = find_runs(hashed, counts)
    change = np.zeros(len(hashed) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.searchsorted(runs[:, 0], limits)
    for k in np.flatnonzero(np.diff(bounds)):
        split[k] = compress(split[k], kept[limits[k] : limits[k + 1]].tolist())
    starts = runs[:, 0] - np.repeat(limits[:-1], np.diff(bounds))
    rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), pa.array([b" ".join(words) for words in split], pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, found in the whole of ``text``.

    A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` times its smallest period that
    neither neighbouring word would extend.  ``runs`` lists start (a word number from 0), length and
    period in words, by start and then period.  ``collapsed`` has all words but those that a run
    repeats after its first period, one space apart.

    A null or empty text has no runs and an empty ``collapsed``.  Rows are handled alone, so repeated ones get
    equal results.  Columns named ``runs`` or ``collapsed`` are replaced and all others stay.  A text
    is held whole by one task, which needs about thirty times its size.
    """
    return map_texts(docs, lambda: _collapse, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def highest_exponent(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equal ones; null without runs."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the highest exponent, and digests of all runs
    and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("best", highest_exponent(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
