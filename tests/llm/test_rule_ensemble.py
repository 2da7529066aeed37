"""Quality rules learned from labels.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tablewarden.llm.rule_ensemble import Rule, RuleScore, fit_rules, labelled_statistics, score_texts, statistics

DOC = "doc_id long, text string, score string, symbols string"


def make_text(rng, good):
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 80))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$"]) if rng.random() < 0.8 else w for w in words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(k, make_text(rng, k % 3 > 0), None, "x") for k in range(600)]
    docs = spark.createDataFrame([*rows, (9000, None, None, "x"), (9001, "", None, "x"), (9002, "word " * 200_000, None, "x"), (None, "a", None, "x")], DOC)
    labels = spark.createDataFrame([*((k, int(k % 3 > 0)) for k in range(300)), (5, None), (None, 1), (99_999, 1)], "doc_id long, label int")
    taught = labelled_statistics(docs, labels)
    assert taught.count() == 300
    score = fit_rules(taught, list(statistics(F.lit(""))))
    assert 0 < len(score.rules) < 40
    found = {r.doc_id: r for r in score_texts(docs, score).collect()}
    assert sum((found[k].score >= 0.5) == (k % 3 > 0) for k in range(300, 600)) >= 294
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.symbols == "x" for r in found.values())
    assert found[9000].score == found[9001].score
    assert labelled_statistics(docs, labels, limit=100).count() < 160


def test_rules_become_one_column(spark):
    rules = (Rule((("a", 1.0, 3.0), ("b", -float("inf"), 0.5)), 2.0), Rule((("a", 2.0, float("inf")),), -1.0))
    rows = spark.createDataFrame([(1.0, 0.0), (3.0, 0.5), (4.0, 0.0), (2.0, 0.6)], "a double, b double")
    scored = rows.select(RuleScore(rules, 0.5).column().alias("s"))
    odds = [round(r[0], 9) for r in scored.select(F.log(F.col("s") / (1 - F.col("s")))).collect()]
    assert odds == [0.5, 1.5, -0.5, 0.5]


def test_one_label_or_none_gives_a_constant(spark):
    rows = spark.createDataFrame([(1.0, 1.0)] * 8, "label double, a double")
    assert fit_rules(rows, ["a"]).rules == ()
    docs = spark.createDataFrame([(1, "a b", None, None)], DOC)
    assert round(score_texts(docs, fit_rules(rows, ["a"])).first().score, 6) == 0.9
    assert score_texts(docs, fit_rules(rows.limit(0), ["a"])).first().score == 0.5
    assert score_texts(docs.limit(0), fit_rules(rows, ["a"])).count() == 0
