"""A text quality score made of a few readable rules.

Shallow trees over text statistics propose rules: every path from a root is a conjunction of
limits.  A lasso keeps the few that matter and weighs them.  What is learned is a small list of rules,
compiled into one column expression, so scoring any number of texts stays inside Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewarden.llm.components import stored
from tablewarden.llm.expressions import word_count
from tablewarden.session import scratch_dir

TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.001
_AGAIN = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D](?=\1(?![^\x20\x09-\x0D]))"


@dataclass(frozen=True)
class Rule:
    """Holds where every named statistic is above its lower and not above its upper limit."""

    limits: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        bounds = [F.col(name) > low for name, low, _ in self.limits if low > -math.inf]
        bounds += [F.col(name) <= high for name, _, high in self.limits if high < math.inf]
        return reduce(Column.__and__, bounds)


@dataclass(frozen=True)
class RuleScore:
    """A logistic score: the sum of the weights of all rules that hold, and a constant."""

    rules: tuple[Rule, ...]
    constant: float

    def column(self) -> Column:
        total = reduce(Column.__add__, [F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.constant))
        return 1 / (1 + F.exp(-total))


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text whatever its length; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    total = F.greatest(word_count(text), F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    single = lambda sign: F.length(text) - F.length(F.replace(text, F.lit(sign)))
    return {
        "word_length": F.length(text) / total,
        "symbols": count("[#$%&*<>@^_~=+]") / total,
        "bars": single("|") / total,
        "exclamations": single("!") / total,
        "stops": single(".") / total,
        "capitals": count(r"\p{Lu}\p{Lu}") / total,
        "digits": count(r"\d") / total,
        "again": count(_AGAIN) / total,
        "lines": (single("\n") + 1) / total,
    }


def _paths(nodes: Iterable[Row], names: list[str]) -> set[Rule]:
    """The conjunction of limits on the way to every node of every tree."""
    table = {(row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in nodes}
    found: set[Rule] = set()

    def visit(tree: int, node: int, limits: dict[str, tuple[float, float]]) -> None:
        if limits:
            found.add(Rule(tuple(sorted((name, *pair) for name, pair in limits.items()))))
        split = table[tree, node]["split"]
        if table[tree, node]["leftChild"] < 0:
            return
        name, limit = names[split["featureIndex"]], split["leftCategoriesOrThreshold"][0]
        low, high = limits.get(name, (-math.inf, math.inf))
        visit(tree, table[tree, node]["leftChild"], limits | {name: (low, min(high, limit))})
        visit(tree, table[tree, node]["rightChild"], limits | {name: (max(low, limit), high)})

    for tree, node in table:
        if node == 0:
            visit(tree, node, {})
    return found


def fit_rules(rows: DataFrame, names: list[str], trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleScore:
    """Learn a score from ``rows``: the columns ``names`` and ``label`` (0 or 1).

    Without rows of both labels there is nothing to tell apart, and the score is the share of ones, kept away
    from 0 and 1.
    """
    ones, total = rows.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if ones in (0, total):
        return RuleScore((), math.log((ones + 1) / (total - ones + 1)))
    labelled = rows.select("label", *names, array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features"))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7)
    folder = scratch_dir(rows.sparkSession, "forest")
    forest.fit(labelled).save(folder)
    rules = sorted(_paths(rows.sparkSession.read.parquet(f"{folder}/data").collect(), names), key=lambda rule: rule.limits)
    if not rules:
        return RuleScore((), math.log(ones / (total - ones)))
    holding = array_to_vector(F.array(*[rule.holds().cast("double") for rule in rules]))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=40, tol=1e-4)
    model = lasso.fit(stored(labelled.select("label", holding.alias("features"))))
    weighed = (replace(rule, weight=float(w)) for rule, w in zip(rules, model.coefficients, strict=True))
    return RuleScore(tuple(rule for rule in weighed if abs(rule.weight) > 1e-6), float(model.intercept))


def labelled_statistics(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """The statistics of about ``limit`` labelled documents, or of all if there are fewer.

    ``labels`` has ``doc_id`` and ``label``; rows without either are ignored.  Rows are picked by a hash of their id,
    so every run learns from the same ones.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    share = limit / max(limit, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``limit`` pairs of numbers, or nearly
    measured = found.select("doc_id", F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return stored(measured.repartition(1).sortWithinPartitions(*measured.columns))


def score_texts(docs: DataFrame, score: RuleScore) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the whole of ``text``.

    A column named ``score`` is replaced and all others stay.  A null text is scored as an empty one.  Rows are
    scored by their text alone.
    """
    own = {f"statistic {name}": c for name, c in statistics(F.col("text")).items()}
    renamed = [replace(r, limits=tuple((f"`statistic {n}`", *pair) for n, *pair in r.limits)) for r in score.rules]
    return docs.withColumns(own).withColumn("score", RuleScore(tuple(renamed), score.constant).column()).drop(*own)
