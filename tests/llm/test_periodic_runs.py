"""Periodic runs against a version that tries every lag.  All texts are made up for the tests."""

import random
import re

import numpy as np

from tablewarden.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        k = lag
        while k < len(words):
            first = k
            while k < len(words) and words[k] == words[k - lag]:
                k += 1
            if k - first + lag >= max(6, 4 * lag):
                found.setdefault((first - lag, k - first + lag), lag)
            k += 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = []
    while len(words) < rng.randrange(300):
        part = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randrange(1, 40))]
        words += part * rng.randrange(1, 6) + part[: rng.randrange(len(part))]
    return words


def test_runs_of_several_texts_equal_a_search_of_all_lags():
    rng = random.Random(1)
    for _ in range(300):
        texts = [looping_words(rng) for _ in range(3)]
        begins = np.cumsum([0, *map(len, texts)]).tolist()
        expected = [(start + begin, length, lag) for begin, words in zip(begins, texts, strict=False) for start, length, lag in plain_runs(words)]
        hashed = np.array([hash(word) for words in texts for word in words], dtype=np.int64)
        assert [tuple(run) for run in find_runs(hashed, [len(words) for words in texts]).tolist()] == expected


def test_collapsed_texts_and_untouched_columns(spark):
    rng = random.Random(2)
    texts = [" ".join(looping_words(rng)) for _ in range(30)]
    texts += [None, "", " \t\n", "a a a a a a", "é é é é é b\x0bb\x1cb", "a b " * 40_000, texts[0]]
    ids = [2**60 + 1, None, 2**60 + 3, *range(len(texts) - 3)]
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(texts), strict=True)), "doc_id long, text string, runs string").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert set(rows) == set(ids)
    for doc_id, text in zip(ids, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 5000:
            runs = plain_runs(words)
            gone = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert [tuple(r) for r in rows[doc_id].runs] == runs
            assert rows[doc_id].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        else:
            assert rows[doc_id].collapsed == "a b" and [tuple(r) for r in rows[doc_id].runs] == [(0, 80_000, 2)]


def test_digests_name_the_run_with_most_repeats(spark):
    text = " ".join(["x", *["a", "b"] * 4, "y", *["c"] * 7, "z", *["d"] * 7])
    row, none = sorted(run_digests(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).collect())
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 10, 7, 1, 7000)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
