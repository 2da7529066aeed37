"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every document's set of five-word shingles gets a signature of ``COORDINATES`` minima.
   Documents with equal sets form one class, which its smallest id stands for.
2. Classes are posted under each (coordinate, value) pair.  Two sets whose similarity reaches the
   limit agree on at least ``needed_matches`` coordinates but for a chance of ``MISS``, so the pairs
   that no other class shares are skipped, and of a class's other pairs only the rarest are kept: if
   two classes agree on so many coordinates, these prefixes have a pair in common.
3. Collisions are counted from 8-bit copies of the coordinates, inside the join.  Neighbours in a
   posting list are compared first; afterwards only classes that are not connected yet meet, so a
   large group of copies never yields all its pairs.
4. Each connected group is confirmed on full shingle sets.  Larger groups are
   not gathered: their matching pairs are confirmed pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.components import checkpointed, connected_components
from tablewarden.llm.shingles import chunks, hash_shingles, hash_words
from tablewarden.llm.similar_sets import connect_group, similar_pairs
from tablewarden.llm.texts import map_texts

COORDINATES = 64
#: Highest chance that a pair at the limit agrees on too few coordinates to be compared.
MISS = 2.5e-6
GROUP_SHINGLES = 8_000_000
GROUP_MEMBERS = 20_000
#: Length of the id stretches in which posting lists are sorted.
NEIGHBOURHOOD = 1 << 16

_seeds = np.random.default_rng(5)
_XOR = _seeds.integers(0, 2**32, COORDINATES, dtype=np.uint32)
_FACTOR = _seeds.integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = [f"s{k}" for k in range(COORDINATES // 8)]


def needed_matches(ratio: tuple[int, int], miss: float = MISS) -> int:
    """The most coordinates on which sets at the limit ``ratio`` agree but for a chance of ``miss``; at least one."""
    same, matches = ratio[0] / ratio[1], 0
    below = 0.0
    while matches < COORDINATES:
        below += math.comb(COORDINATES, matches) * same**matches * (1 - same) ** (COORDINATES - matches)
        if below > miss:
            break
        matches += 1
    return max(matches, 1)


def _signatures(texts: list[bytes]) -> list[pa.Array]:
    """Of each text: how many shingles it has, a digest of their set, and the minima of its signature."""
    sizes, marks, lows = [], [], []
    for _, part in chunks(texts, 1 << 18):
        values, where = hash_shingles(*hash_words(part))
        filled = np.flatnonzero(np.diff(where))
        low = np.zeros((len(part), COORDINATES), dtype=np.uint32)
        if len(values):
            short = (values >> np.uint64(32)).astype(np.uint32)
            for k in range(COORDINATES):
                low[filled, k] = np.minimum.reduceat((short ^ _XOR[k]) * _FACTOR[k], where[filled])
        lows += [x.tobytes() for x in low]
        for d in range(len(part)):
            own = np.sort(values[where[d] : where[d + 1]])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
            sizes.append(len(own))
            marks.append(blake2b(own.tobytes(), digest_size=16).digest())
    return [pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(lows, pa.binary())]


def _postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        low = np.frombuffer(b"".join(batch["low"]), dtype=np.uint32).reshape(-1, COORDINATES)
        pairs = (np.arange(COORDINATES, dtype=np.int64) << 32) | low.astype(np.int64)
        sketch = np.ascontiguousarray((low >> np.uint32(7)).astype(np.uint8)).view(np.int64)
        out = {"id": batch["id"], "mark": batch["mark"], "n": batch["n"], "pairs": list(pairs)}
        yield pd.DataFrame(out | {name: sketch[:, k] for k, name in enumerate(_SKETCH)})


def _matches(left: str, right: str) -> Column:
    """On how many coordinates two sketches agree: their equal bytes."""

    def unequal(name: str) -> Column:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        for step in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    return F.lit(COORDINATES) - reduce(lambda a, b: a + b, map(unequal, _SKETCH))


def _rare_pairs(classes: DataFrame, matches: int) -> DataFrame:
    """Each class's posted pairs: the rarest that any partner must share one of."""
    sketch = ", ".join(f"{name} long" for name in _SKETCH)
    made = classes.mapInPandas(_postings, f"id long, mark binary, n long, pairs array<long>, {sketch}")
    posts = made.select("id", "mark", F.explode("pairs").alias("pair"))
    shared = posts.groupBy("pair").count().where("count > 1")
    kept = posts.join(shared, "pair").groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("shared"))
    prefix = F.slice("shared", 1, F.size("shared") - matches + 1).getField("pair")
    kept = kept.where(F.size("shared") >= matches).select("id", "mark", prefix.alias("pairs"))
    return made.drop("pairs").join(kept, ["id", "mark"])


def _candidate_groups(nodes: DataFrame, ratio: tuple[int, int], matches: int) -> DataFrame:
    """Groups that hold every two classes with enough matches together."""
    near, whole = ratio
    posts = nodes.select(F.explode("pairs").alias("pair"), "id", F.struct("id", "n", *_SKETCH).alias("x"))
    # The neighbour before each class by id.  A list is sorted in stretches of ids, and the ends of
    # the stretches are compared once more.
    posts = posts.withColumn("stretch", F.expr(f"id div {NEIGHBOURHOOD}"))
    ends = posts.groupBy("pair", "stretch").agg(F.min_by("x", "id").alias("x"), F.max_by("x", "id").alias("last"))
    ends = ends.withColumn("y", F.lag("last").over(Window.partitionBy("pair").orderBy("stretch"))).select("x", "y")
    beside = posts.select("x", F.lag("x").over(Window.partitionBy("pair", "stretch").orderBy("id")).alias("y")).union(ends).where("y is not null")
    beside = beside.where(_matches("x", "y") >= matches).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    first = connected_components(beside.distinct())
    named = nodes.join(first, "id", "left").withColumn("root", F.coalesce("root", "id"))
    posts = named.select(F.explode("pairs").alias("pair"), "root", F.struct("id", "n", *_SKETCH).alias("x"))
    apart = posts.groupBy("pair").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("pair")
    posts = checkpointed(posts.join(apart, "pair"))
    other = posts.select("pair", F.col("root").alias("other"), F.col("x").alias("y"))
    close = (F.col("x.n") * whole >= F.col("y.n") * near) & (F.col("y.n") * whole >= F.col("x.n") * near)
    met = posts.join(other, "pair").where((F.col("root") < F.col("other")) & close & (_matches("x", "y") >= matches))
    second = connected_components(met.select(F.col("root").alias("a"), F.col("other").alias("b")).distinct())
    second = second.select(F.col("id").alias("root"), F.col("root").alias("top"))
    grouped = named.join(second, "root", "left").withColumn("grp", F.coalesce("top", "root")).drop("root", "top")
    return checkpointed(grouped)


def _confirm_group(group: pd.DataFrame, ratio: tuple[int, int], matches: int) -> pd.DataFrame:
    sketch = np.ascontiguousarray(group[_SKETCH].to_numpy(np.int64)).view(np.uint8)

    def agreement(k: int) -> np.ndarray:
        equal = np.count_nonzero(sketch[:k] == sketch[k], axis=1)
        return np.where(equal >= matches, equal, 0)

    return connect_group(group["id"].to_numpy(), list(group["text"]), ratio, agreement)


def _links(docs: DataFrame, classes: DataFrame, ratio: tuple[int, int], limits: tuple[int, int]) -> DataFrame:
    """Confirmed links ``a``, ``b`` that connect all classes which similar sets connect."""
    matches = needed_matches(ratio)
    groups = _candidate_groups(checkpointed(_rare_pairs(classes, matches)), ratio, matches)
    sizes = groups.groupBy("grp").agg(F.count("*").alias("members"), F.sum("n").alias("total")).where("members > 1")
    members = groups.join(sizes, "grp").withColumn("fits", (F.col("total") <= limits[0]) & (F.col("members") <= limits[1]))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    small = members.where("fits").select("id", "grp", *_SKETCH).join(texts, "id")
    links = small.groupBy("grp").applyInPandas(lambda group: _confirm_group(group, ratio, matches), "a long, b long")
    large = checkpointed(members.where("not fits").select("id", "n", "pairs", *_SKETCH))
    if large.isEmpty():
        return links
    near, whole = ratio
    posts = large.select(F.explode("pairs").alias("pair"), F.struct("id", "n", *_SKETCH).alias("x"))
    close = (F.col("x.n") * whole >= F.col("y.n") * near) & (F.col("y.n") * whole >= F.col("x.n") * near)
    met = posts.join(posts.withColumnRenamed("x", "y"), "pair").where((F.col("x.id") < F.col("y.id")) & close & (_matches("x", "y") >= matches))
    pairs = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return links.union(pairs.mapInPandas(lambda batches: similar_pairs(batches, ratio), "a long, b long"))


def near_duplicates(
    docs: DataFrame, ratio: tuple[int, int] = (85, 100), limits: tuple[int, int] = (GROUP_SHINGLES, GROUP_MEMBERS)
) -> DataFrame:
    """Each document's near-duplicate component.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  Two documents are
    linked if the shingles they share are at least ``ratio`` of those that either has.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the smallest
    id that links reach, itself included) and ``kept`` (whether it is that document).

    A text without words, or null, has no shingles and no links.  Rows that repeat an id count as
    versions of one document, and a link of any version joins it.  A row without an id is linked
    with nothing; its component is null and it is kept.  ``limits`` are the shingles and the classes
    of a group up to which one task confirms it.
    """
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = map_texts(signed, lambda: _signatures, "n_shingles long, mark binary, low binary", keep_text=False)
    signed = checkpointed(signed)
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("mark").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("low").alias("low"))
    classes = checkpointed(classes)
    found = _links(docs, classes, ratio, limits)
    versions = linkable.join(classes.select("mark", "id"), "mark").where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    repeated = linkable.groupBy("doc_id").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high").select("doc_id")
    links = found.union(versions.join(repeated, F.col("a") == F.col("doc_id"), "left_semi"))
    roots = connected_components(links)
    named = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("mark")).alias("mark"))
    named = named.join(classes.select("mark", "id"), "mark", "left")
    start = F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id"))
    named = named.withColumn("id", start).join(roots, "id", "left")
    component = F.coalesce("root", "id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
