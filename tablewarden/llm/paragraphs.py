"""Repeated text across documents: similar lines by MinHash banding, and shared passages inside others.

Lines are paragraphs.  Equal paragraphs form one class.  The minima of each class's five-word
shingles are cut into bands, as many as the wanted recall needs; classes that collide in a band are
candidates, and groups of candidates are confirmed by exact Jaccard similarity.  Of each component
of similar paragraphs the first occurrence stays, and all others are listed for removal.

A passage can also be shared by lines that otherwise differ, or run over many short lines.  So each
document's words are cut again where the words themselves decide: at the lowest word hash of every
window of ``window`` words.  A piece runs from a cut to the first cut at least ``min_words`` later.
Cuts inside a shared passage are the same in both documents, so one of ``2 * window + min_words - 1``
words (49 by default) always holds a whole piece.  Equal pieces are found by their hash, and those
that continue each other are joined to one passage.  Pieces are too short for similarity to add
anything: one changed word inside takes a piece of 34 words below 0.8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.components import checkpointed, connected_components, stored
from tablewarden.llm.shingles import chunks, hash_shingles, hash_stretches, hash_words, mix, shingle_sets
from tablewarden.llm.similar_sets import connect_sets, similar_pairs

MIN_WORDS = 20
WINDOW = 15
RECALL = 0.99999
GROUP_WORDS, GROUP_MEMBERS = 8_000_000, 20_000
#: About how many words of small groups are confirmed in one call; most groups have two short members.
PACK_WORDS = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float = RECALL, minima: int = 64) -> tuple[int, int]:
    """Bands and rows in each: the longest rows that ``minima`` allow, in the fewest bands in which a pair
    at ``similarity`` still collides with ``recall``.
    """
    needed = lambda rows: max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))))
    return [(needed(rows), rows) for rows in range(1, minima + 1) if rows == 1 or needed(rows) * rows <= minima][-1]


def _banded(batches: Iterator[pd.DataFrame], bands: int, rows: int, min_words: int) -> Iterator[pd.DataFrame]:
    seeds = np.random.default_rng(23)
    xor = seeds.integers(0, 2**32, bands * rows, dtype=np.uint32)
    factor = seeds.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        lines = [(d, k, line) for d, text in zip(batch["doc_id"], batch["text"], strict=True) for k, line in enumerate((text or "").split("\n")) if len(line) >= 2 * min_words - 1]
        for first, part in chunks([line for _, _, line in lines], 1 << 18):
            words, offsets = hash_words(part)
            sizes = np.diff(offsets)
            long = np.flatnonzero(sizes >= max(min_words, 1))
            if not len(long):
                continue
            values, where = hash_shingles(words, offsets)
            # Two independent sums over the word sequence name a paragraph.
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(offsets[:-1], sizes).astype(np.uint64)
            name = np.add.reduceat(mix(words ^ mix(place + _BASE)), offsets[:-1][long])
            low = np.empty((len(long), bands * rows), dtype=np.uint64)
            short = (values >> np.uint64(32)).astype(np.uint32)
            for k in range(bands * rows):
                low[:, k] = np.minimum.reduceat((short ^ xor[k]) * factor[k], where[:-1][long])
            keys = np.zeros((len(long), bands), dtype=np.uint64)
            for k in range(rows):
                keys = keys * _BASE + low[:, k::rows]
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            own = [lines[first + k] for k in long]
            yield pd.DataFrame({"doc_id": [x[0] for x in own], "paragraph": [x[1] for x in own], "n_words": sizes[long], "name": name.view(np.int64), "bands": list(keys.view(np.int64))})


def _cuts(words: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Where the lowest word hash of each window lies, the first of equal ones; no window spans two texts."""
    if len(words) < window:
        return np.zeros(0, dtype=np.int64)
    low = (mix(words) >> np.uint64(32) << np.uint64(32)) | np.arange(len(words), dtype=np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        low, size = np.minimum(low[:-step], low[step:]), size + step
    whole = np.ones(len(low), dtype=bool)
    for end in offsets[1:-1]:
        whole[max(end - window + 1, 0) : end] = False
    place = (low[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)  # never falls from a window to the next
    return place[np.diff(place, prepend=-1) > 0]


def _pieces(batches: Iterator[pd.DataFrame], window: int, min_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, part in chunks(list(batch["text"]), 1 << 18):
            lines = [text.split(b"\n") for text in part]
            begins = np.cumsum([0, *map(len, lines)])
            words, at = hash_words([line for own in lines for line in own])
            offsets = at[begins]
            cuts = _cuts(words, offsets, window)
            after = np.searchsorted(cuts, cuts + min_words)
            starts, ends = cuts[after < len(cuts)], cuts[after[after < len(cuts)]]
            text = np.searchsorted(offsets, starts, side="right") - 1
            inside = ends < offsets[text + 1]
            starts, ends, text = starts[inside], ends[inside], text[inside]
            line, last = (np.searchsorted(at, place, side="right") - 1 for place in (starts, ends - 1))
            name = hash_stretches(words, starts, ends).view(np.int64)
            yield pd.DataFrame({"doc_id": ids[first + text], "start": starts - offsets[text], "size": ends - starts, "line": line - begins[text], "word": starts - at[line], "last": last - begins[text], "name": name})


def _confirm(pack: pd.DataFrame, ratio: tuple[int, int]) -> pd.DataFrame:
    """Links within each group ``grp`` of ``pack``; all lines are hashed together."""
    pack = pack.sort_values("grp", kind="stable")
    names, keys, sets = pack["name"].to_numpy(), np.stack(pack["bands"]), list(shingle_sets(list(pack["line"])))
    ends = np.flatnonzero(np.diff(pack["grp"].to_numpy())) + 1
    links = []
    for first, end in zip([0, *ends], [*ends, len(pack)], strict=True):
        own = keys[first:end]
        links += connect_sets(names[first:end], sets[first:end], ratio, lambda k, own=own: np.count_nonzero(own[:k] == own[k], axis=1))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _shared_passages(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """Passages that an earlier place holds word for word, with the lines they begin and end in."""
    kind = "doc_id long, start long, size int, line int, word int, last int, name long"
    pieces = docs.mapInPandas(lambda b: _pieces(b, window, min_words), kind)
    # Pieces are many and few repeat, so they are shuffled once and only the repeats are stored.
    found = pieces.withColumn("kept", F.min(F.struct("doc_id", "start", "line", "word")).over(Window.partitionBy("name")))
    # A piece that overlaps the one that stays, as in a word said over and over, is no repeat of it.
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") >= F.col("kept.start") + F.col("size"))
    found = stored(found.where(apart).drop("name"))
    # Under one name, the kept document's id serves the window and the groups, so rows are shuffled once for both.
    found = found.withColumns({"kept_doc_id": F.col("kept.doc_id"), "shift": F.col("start") - F.col("kept.start"), "end": F.col("start") + F.col("size")})
    found = found.select("doc_id", "kept_doc_id", "shift", "start", "end", "line", "word", "last", F.struct("kept.line", "kept.word").alias("kept"))
    line = Window.partitionBy("doc_id", "kept_doc_id", "shift").orderBy("start")
    found = found.withColumn("reached", F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1)))
    found = found.withColumn("passage", F.count_if(F.col("reached").isNull() | (F.col("start") > F.col("reached"))).over(line))
    place = F.min(F.struct("start", "line", "word", "kept")).alias("first")
    joined = found.groupBy("doc_id", "kept_doc_id", "shift", "passage").agg(place, F.max("end").alias("end"), F.max("last").alias("last"))
    kept_place = [F.col("first.kept.line").alias("kept_paragraph"), F.col("first.kept.word").alias("kept_first_word")]
    return joined.select("doc_id", F.col("first.line").alias("paragraph"), F.col("first.word").alias("first_word"), (F.col("end") - F.col("first.start")).alias("n_words"), "kept_doc_id", *kept_place, "last")


def repeated_paragraphs(docs: DataFrame, ratio: tuple[int, int] = (4, 5), min_words: int = MIN_WORDS, limits: tuple[int, int] = (GROUP_WORDS, GROUP_MEMBERS)) -> DataFrame:
    """Every paragraph that says nearly the same as an earlier one, and every other passage that repeats one.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``paragraph`` (the number from 0 of the line in which the repeat begins), ``first_word`` (its place in
    that line, 0 for whole lines), ``n_words``, and ``kept_doc_id``, ``kept_paragraph`` and
    ``kept_first_word`` of what stays.  A passage may run over several lines; one inside a line that is
    itself listed is not listed again.  The first occurrence by id and place stays.  Case and white space
    do not count.  Repeats under ``min_words`` words, null and empty texts and rows without an id are left alone.  Rows that repeat an id and a
    line are one occurrence.  Repeats inside one document count too.  Classes are named by 64 bits of
    a hash.  ``limits`` are the words and classes of a group up to which one task confirms it.
    """
    bands, rows = choose_bands(ratio[0] / ratio[1])
    kind = "doc_id long, paragraph int, n_words long, name long, bands array<long>"
    known = docs.where("doc_id is not null").select("doc_id", "text")
    # Bands are random and wide.  Executors keep them on their disks until similar paragraphs are listed.
    found = known.mapInPandas(lambda b: _banded(b, bands, rows, min_words), kind).persist(StorageLevel.DISK_ONLY)
    classes = found.groupBy("name").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands"))
    classes = classes.persist(StorageLevel.DISK_ONLY)

    # Both sides of the join read the same shuffled rows, and only the few shared bands are held.
    posts = classes.select("name", F.explode("bands").alias("band")).repartition("band")
    shared = posts.groupBy("band").agg(F.min("name").alias("b"), F.max("name").alias("last")).where("b < last").select("band", "b")
    groups = connected_components(posts.join(shared.hint("shuffle_hash"), "band").where("name <> b").select(F.col("name").alias("a"), "b").distinct())
    groups = classes.join(groups.select(F.col("id").alias("name"), F.col("root").alias("grp")), "name")
    sizes = groups.groupBy("grp").agg(F.count("*").alias("members"), F.sum("n_words").alias("total"))
    groups = checkpointed(groups.join(sizes, "grp").withColumn("fits", (F.col("members") <= limits[1]) & (F.col("total") <= limits[0])))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).where(F.length("line") >= 2 * min_words - 1)
    place = [F.col("first.doc_id").alias("doc_id"), F.col("first.paragraph").alias("paragraph")]
    members = groups.select("grp", "name", "bands", "fits", *place).join(lines, ["doc_id", "paragraph"])

    packs = 1 + (groups.where("fits").agg(F.sum("n_words")).first()[0] or 0) // PACK_WORDS
    packed = members.where("fits").select(F.pmod(F.xxhash64("grp"), F.lit(packs)).alias("pack"), "grp", "name", "bands", "line")
    links = packed.groupBy("pack").applyInPandas(lambda pack: _confirm(pack, ratio), "a long, b long")
    large = groups.where("not fits")
    if not large.isEmpty():
        posts = large.select("name", F.explode("bands").alias("band"))
        pairs = posts.toDF("a", "band").join(posts.toDF("b", "band"), "band").where("a < b").select("a", "b").distinct()
        texts = members.where("not fits").select("name", "line")
        pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = links.union(pairs.mapInPandas(lambda b: similar_pairs(b, ratio), "a long, b long"))
    roots = connected_components(links)

    named = classes.join(roots.select(F.col("id").alias("name"), "root"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    kept = named.groupBy("root").agg(F.min("first").alias("kept"))
    named = named.join(kept, "root").select("name", "kept")
    rows_ = found.select("doc_id", "paragraph", "n_words", "name").join(named, "name").where(F.struct("doc_id", "paragraph") > F.col("kept"))
    rows_ = rows_.select("doc_id", "paragraph", F.lit(0).alias("first_word"), "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"), F.lit(0).alias("kept_first_word"))
    rows_ = stored(rows_.distinct())
    classes.unpersist()
    found.unpersist()
    listed = rows_.select("doc_id", "paragraph", F.col("paragraph").alias("last")).distinct()
    passages = _shared_passages(known, WINDOW, min_words).join(listed, ["doc_id", "paragraph", "last"], "left_anti")
    return rows_.union(passages.select(rows_.columns))
