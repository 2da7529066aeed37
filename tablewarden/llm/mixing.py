"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  What the target holds in whole multiples of the source is
taken as certain copies of each document.  For the rest, every document has a chance of one more copy that grows with
its size, such that the expected words are those still needed.  Its rank is the odds of a random number
divided by the odds of that chance, and the lowest ranks are taken as long as they fit.  The cut is found
from sums over rank intervals, so no source is sorted in one place.  What is missing then is less than one
document, so few can still be taken: those are tried one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.components import checkpointed, stored
from tablewarden.llm.expressions import word_count

MAX_COPIES = 3
INTERVALS = 1 << 16


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``target`` of each source from its ``source_size``; one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes by
    weight.  None gets more than ``max_copies`` times its size: the excess goes to the others.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = F.col("source_size") * max_copies
    filling = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = ranked.withColumn("level", left / weights).withColumn("full", limit < F.col("level") * F.col("weight"))
    level = level.withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
    target = F.when(F.col("full"), limit.cast("double")).otherwise(F.least(limit.cast("double"), F.col("common") * F.col("weight")))
    return level.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _rank(size: Column, plan: Column, seed: int) -> Column:
    """Odds of a uniform number over the odds of one more copy."""
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "source", "__nth", F.lit(seed)), 11)
    uniform = (drawn + 0.5) / float(1 << 53)
    chance = F.least(plan["rest"] * size / F.greatest(plan["squares"], F.lit(1.0)), F.lit(1 - 1e-9))
    return uniform / (1 - uniform) * (1 - chance) / F.greatest(chance, F.lit(1e-12))


def _part(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * INTERVALS)


def _key(rank: Column, size: Column) -> Column:
    return F.struct(rank.alias("rank"), F.col("doc_id"), F.col("__nth").alias("nth"), size.alias("size"))


def _taken(passes: Column, key: Column) -> Column:
    """Whether one of the ``passes`` through the ranks took the document with ``key``."""
    part = _part(key["rank"])
    within = lambda p: (part < p["cut"]) | ((part == p["cut"]) & F.coalesce(key <= p["last"], F.lit(False)))
    return F.exists(passes, lambda p: (key["size"] <= p["gap"]) & within(p))


def _first_pass(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` after the first pass: the documents that fit, by rank, up to the first that doesn't any more.

    ``rows`` has ``source`` and ``key``.
    """
    left = plan.where("gap > 0").select(F.col("source").alias("of"), "gap")
    fitting = rows.join(left, F.col("source").eqNullSafe(F.col("of"))).where("key.size <= gap")
    fitting = fitting.select("of", "gap", "key", _part(F.col("key.rank")).alias("part"))
    running = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = fitting.groupBy("of", "part").agg(F.sum("key.size").alias("words"), F.first("gap").alias("gap"))
    parts = parts.withColumn("upto", F.sum("words").over(running))
    over = F.col("upto") > F.col("gap")
    cuts = parts.groupBy("of").agg(F.coalesce(F.min(F.when(over, F.col("part"))), F.lit(INTERVALS + 1)).alias("cut"), F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("before"))
    cuts = stored(cuts.withColumnRenamed("of", "cut_of"))
    order = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = fitting.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("part") == F.col("cut")))
    edge = edge.withColumn("reached", F.col("before") + F.sum("key.size").over(order)).where("reached <= gap")
    edge = edge.groupBy(F.col("of").alias("edge_of")).agg(F.max("reached").alias("reached"), F.max("key").alias("last"))
    found = cuts.join(edge, F.col("cut_of").eqNullSafe(F.col("edge_of")), "left")
    after = plan.join(found, F.col("source").eqNullSafe(F.col("cut_of")), "left")
    done = F.when(F.col("cut").isNotNull(), F.array(F.struct("gap", "cut", "last"))).otherwise(F.array())
    return after.select(*[c for c in plan.columns if c != "gap"], (F.col("gap") - F.coalesce("reached", "before", F.lit(0))).alias("gap"), done.alias("passes"))


def _later_passes(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``gap`` and ``passes`` of each source ``of`` after going on by rank and taking whatever still fits.

    Once a size doesn't fit it never does again.  So of each size only the first documents count, as many as the
    gap holds and one more, which ends the pass.
    """
    left = plan.where("gap > 0").select(F.col("source").alias("of"), "gap", "passes")
    fitting = rows.join(left, F.col("source").eqNullSafe(F.col("of"))).where((F.col("key.size") <= F.col("gap")) & ~_taken(F.col("passes"), F.col("key")))
    alike = Window.partitionBy("of", "key.size").orderBy("key")
    fitting = fitting.withColumn("earlier", F.row_number().over(alike) - 1).where("earlier * key.size <= gap")
    tried = fitting.groupBy("of").agg(F.first("gap").alias("gap"), F.first("passes").alias("passes"), F.array_sort(F.collect_list("key")).alias("keys"))
    none = F.lit(None).cast(rows.schema["key"].dataType)

    def state(start: Column, gap: Column, last: Column, passes: Column) -> Column:
        return F.struct(start.alias("start"), gap.alias("gap"), last.alias("last"), passes.alias("passes"))

    def ended(s: Column) -> Column:
        return F.concat(s["passes"], F.array(F.struct(s["start"].alias("gap"), _part(s["last"]["rank"]).alias("cut"), s["last"].alias("last"))))

    def step(s: Column, key: Column) -> Column:
        take = state(s["start"], s["gap"] - key["size"], key, s["passes"])
        return F.when(key["size"] <= s["gap"], take).when(key["size"] <= s["start"], state(s["gap"], s["gap"], none, ended(s))).otherwise(s)

    final = F.aggregate("keys", state(F.col("gap"), F.col("gap"), none, F.col("passes")), step)
    done = tried.select("of", final.alias("s"))
    return done.select("of", "s.gap", F.when(F.col("s.last").isNull(), F.col("s.passes")).otherwise(ended(F.col("s"))).alias("passes"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__nth``, which tells rows that agree in id and source apart."""
    key = ("doc_id", "source")
    repeated = checkpointed(docs.groupBy(*key).count().where("count > 1").select(*[F.col(name).alias(f"__{name}") for name in key]))
    once = docs.withColumn("__nth", F.lit(1))
    if repeated.isEmpty():
        return once
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").eqNullSafe(F.col("__source"))
    several = docs.join(repeated, same, "left_semi").withColumn("__nth", F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("text"), "text")))
    return once.join(repeated, same, "left_anti").union(several)


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a column named ``mix`` is replaced and all
    others stay.  ``size`` is the number of words; a null text has none.  A null source is a source.
    No document is taken more than ``MAX_COPIES`` times.  The same rows and ``seed`` give the same mix.  Rows
    that repeat an id within a source are taken apart.  Documents without words are taken in whole copies only.
    """
    docs = _numbered(docs.drop("mix"))
    size = F.col("__size")
    sized = checkpointed(docs.select("doc_id", "source", "__nth", word_count(F.col("text")).alias("__size")))
    sums = sized.groupBy("source").agg(F.sum("__size").alias("source_size"), F.sum(size.cast("double") * size).alias("squares"))
    plan = source_targets(sums.select("source", "source_size")).withColumnRenamed("source", "of")
    plan = sums.drop("source_size").join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(plan.withColumn("gap", F.col("rest")))

    odds = plan.select(F.col("source").alias("of"), F.struct("rest", "squares").alias("plan"))
    rows = sized.where(size > 0).join(odds, F.col("source").eqNullSafe(F.col("of"))).where("plan.rest > 0")
    rows = stored(rows.select("source", _key(_rank(size, F.col("plan"), seed), size).alias("key")))
    plan = stored(_first_pass(rows, plan))
    later = _later_passes(rows, plan).toDF("of", "later_gap", "later_passes")
    plan = plan.join(later, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    plan = plan.withColumn("gap", F.coalesce("later_gap", "gap")).withColumn("passes", F.coalesce("later_passes", "passes"))
    plan = stored(plan.drop("later_gap", "later_passes"))

    # The words still missing come from the one document left whose size is nearest to them.
    left = plan.select(F.col("source").alias("of"), "gap", "passes")
    missing = F.abs(F.col("key.size") - F.col("gap"))
    closing = rows.join(left, F.col("source").eqNullSafe(F.col("of"))).where((missing < F.col("gap")) & ~_taken(F.col("passes"), F.col("key")))
    closing = closing.groupBy("of").agg(F.min_by("key", F.struct(missing, "key")).alias("closing"))
    plan = stored(plan.join(closing, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))

    plan = plan.select(F.col("source").alias("__of"), F.struct("source_size", "target", "whole", "rest", "squares", "passes", "closing").alias("__plan"))
    joined = docs.withColumn("__size", word_count(F.col("text"))).join(plan, F.col("source").eqNullSafe(F.col("__of")))
    p = F.col("__plan")
    joined = joined.withColumn("__key", _key(_rank(size, p, seed), size))
    extra = (size > 0) & (_taken(p["passes"], F.col("__key")) | F.coalesce(F.col("__key") == p["closing"], F.lit(False)))
    mix = F.struct(size.alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), (p["whole"] + extra.cast("int")).alias("copies"))
    return joined.withColumn("mix", mix).drop("__size", "__nth", "__key", "__of", "__plan")
