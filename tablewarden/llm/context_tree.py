"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  A decision depends on up to ``DEPTH`` bytes before it; every
context of every length keeps its zeros and ones, and the Krichevsky-Trofimov estimates of all
lengths are mixed by how well each explains the training texts.

A key is a byte with its context, the nearest byte first, so that sorted keys lie in the order of the
tree.  The tree is cut below contexts of two bytes into pieces, each built by one task.  What they add
up to above, 65,280 nodes at most, is mixed on the driver.

Documents are dealt into blocks.  A block asks every piece for the keys that its own texts hold, as one
packed row, so no table goes to every task.  A piece that many blocks ask is copied to several tasks.

Tasks work on a stretch of keys or texts at a time, so beside its texts or keys a task needs little memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.components import stored
from tablewarden.llm.shingles import chunks, hash_words

DEPTH = 6
BLOCK_CHARS = 16_000_000
MAX_PIECES = 4096
SLOT_KEYS = 8_000_000
STRETCH_KEYS = 1 << 18
STRETCH_BYTES = 1 << 18
MERGED_BLOCKS = 64
_CONTEXT, _WORD = 0, 1
_PACKED = "kind int, piece int, size long, total long, seen long, keys binary, n binary"

Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pack(values: np.ndarray) -> bytes:
    """Compressed 8-byte values; equal places of all values lie together."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every byte of every text and of an end after each, and where each text's keys begin."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), dtype=np.uint8).astype(np.int64)
    keys = data[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        keys |= data[DEPTH - k : len(data) - k] << 8 * (DEPTH + 1 - k)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + DEPTH)[:-1]])
    keep = np.ones(len(keys), dtype=bool)
    for k in range(1, DEPTH + 1):  # the padding before each text but the first
        keep[begins[1:] - k] = False
    return keys[keep], np.concatenate([[0], np.cumsum(sizes)])


def _firsts(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones(min(1, len(ordered)), dtype=bool), ordered[1:] != ordered[:-1]])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of sorted parts with their summed counts, found for a range of keys at a time."""
    bounds = max((keys for keys, _ in parts), key=len)[STRETCH_KEYS::STRETCH_KEYS]
    cuts = [[0, *np.searchsorted(keys, bounds), len(keys)] for keys, _ in parts]
    found = []
    for k in range(len(bounds) + 1):
        keys, n = (np.concatenate([values[cut[k] : cut[k + 1]] for values, cut in zip(column, cuts)]) for column in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        starts = np.flatnonzero(_firsts(keys))
        found.append((keys[starts], np.add.reduceat(n, starts) if len(starts) else n))
    return tuple(map(np.concatenate, zip(*found)))


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all parts, each sorted, with their summed counts.

    Parts are added up as they come, whenever those that wait outgrow the sum so far.
    """
    total = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > len(total[0]) + STRETCH_KEYS:
            total, waiting, size = _summed([total, *waiting]), [], 0
    return _summed([total, *waiting])


def _packed_row(kind: int, piece: int, keys: np.ndarray, n: np.ndarray) -> tuple:
    return kind, piece, len(keys), int(n.sum()), int((n > 0).sum()), _pack(keys), _pack(n)


def _block_keys(block: pd.DataFrame, pieces: int) -> pd.DataFrame:
    """What a block's texts hold, and how often its training texts do, as a row for each piece."""

    def counted(keys_of: Callable[[list[bytes]], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for train, rows in block.groupby("train"):
            for _, texts in chunks(rows["text"], STRETCH_BYTES):
                ordered = np.sort(keys_of(texts))
                starts = np.flatnonzero(_firsts(ordered))
                yield ordered[starts], np.diff(starts, append=len(ordered)) * int(train)

    out = []
    for kind, keys_of in ((_CONTEXT, lambda texts: byte_keys(texts)[0]), (_WORD, lambda texts: hash_words(texts)[0].view(np.int64))):
        keys, n = _merged(counted(keys_of))
        piece = (keys >> 40).astype(np.uint16) * np.uint16(40503) % np.uint16(pieces)  # by the two nearest bytes
        order = np.argsort(piece, kind="stable")
        edges = np.searchsorted(piece[order], np.arange(pieces + 1))
        for k in np.flatnonzero(np.diff(edges)):
            own_keys = order[edges[k] : edges[k + 1]]
            out.append(_packed_row(kind, int(k), keys[own_keys], n[own_keys]))
    found = pd.DataFrame(out, columns=["kind", "piece", "size", "total", "seen", "keys", "n"])
    return found.assign(block=block["block"].iloc[0])


def _merge_rows(rows: pd.DataFrame) -> pd.DataFrame:
    keys, n = _merged((_unpack(k), _unpack(c)) for k, c in zip(rows["keys"], rows["n"]))
    row = _packed_row(int(rows["kind"].iloc[0]), int(rows["piece"].iloc[0]), keys, n)
    return pd.DataFrame([(*row, rows["part"].iloc[0])], columns=["kind", "piece", "size", "total", "seen", "keys", "n", "part"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by six."""
    z, low = x + 6, x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(low)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of all zeros and ones of a context under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray | None, depths: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[Level]]:
    """Sum nodes into those of ever shorter contexts, and weigh each against the longer ones below it.

    A node is a context with the bits decided so far (after a leading one) in place of the byte.
    Without ``weighted``, the first depth holds the leaves.
    """
    levels = []
    for depth in depths:
        nodes = nodes & ~((256 ** (DEPTH - depth) - 1) << 8)
        order = np.argsort(nodes, kind="stable")
        first = _firsts(nodes[order])
        at = np.empty(len(nodes), dtype=np.int64)
        at[order] = np.cumsum(first) - 1
        nodes = nodes[order][first]
        zeros, ones = np.bincount(at, zeros, len(nodes)), np.bincount(at, ones, len(nodes))
        own = _estimate(zeros, ones)
        if weighted is None:
            weighted, stay = own, np.ones(len(own))
        else:
            both = np.logaddexp(own, np.bincount(at, weighted, len(nodes)))
            weighted, stay = both - math.log(2), np.exp(own - both)
        levels.append((at, zeros, ones, stay))
    return nodes, zeros, ones, weighted, levels


def descend(levels: list[Level], above: np.ndarray, before: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability of a one at every node that ``climb`` began with.

    ``above`` is that of the next shorter context, taken where training texts never reach; ``before`` is
    what shorter contexts add to the mix and ``left`` the weight that they leave.
    """
    for at, zeros, ones, stay in reversed(levels):
        one = (ones + 0.5) / (zeros + ones + 1)
        above = np.where(zeros + ones > 0, before + left * one, above)
        before, left = before + left * stay * one, left * (1 - stay)
        above, before, left = above[at], before[at], left[at]
    return above, before, left


def _stretches(keys: np.ndarray, depth: int) -> Iterator[slice]:
    """Stretches of sorted keys that hold whole contexts of ``depth`` bytes: about ``STRETCH_KEYS`` keys, or one context."""
    ends = np.append(np.flatnonzero(_firsts(keys >> 8 * (DEPTH + 1 - depth)))[1:], len(keys))
    begin = 0
    while begin < len(keys):
        first, last = np.searchsorted(ends, [begin, begin + STRETCH_KEYS], "right")
        end = int(ends[max(first, last - 1)])
        yield slice(begin, end)
        begin = end


def _steps(keys: np.ndarray, n: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, tuple]]:
    """For each of a byte's eight decisions: the bit taken by every key, and the tree down from ``depth`` bytes."""
    for k in range(8):
        bit = keys >> (7 - k) & 1
        nodes = keys & ~255 | (keys & 255) >> (8 - k) | 1 << k
        yield bit, climb(nodes, n * (1 - bit), n * bit, None, range(DEPTH, depth - 1, -1))


def _tops(keys: np.ndarray, n: np.ndarray, depth: int) -> list[tuple[np.ndarray, ...]]:
    """For each of a byte's eight decisions, the nodes of contexts of ``depth`` bytes: zeros, ones and weights after them."""
    parts = []
    for own in _stretches(keys, depth):
        if own.stop - own.start > STRETCH_KEYS and depth < DEPTH:
            parts.append([climb(*below, (depth,))[:4] for below in _tops(keys[own], n[own], depth + 1)])
        else:
            parts.append([tree[:4] for _, tree in _steps(keys[own], n[own], depth)])
    return [tuple(map(np.concatenate, zip(*step))) for step in zip(*parts)]


def _upper_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """What a piece adds to the nodes of one-byte contexts."""
    found = []
    for nodes, zeros, ones, weighted in _tops(_unpack(rows["keys"].iloc[0]), _unpack(rows["n"].iloc[0]), 2):
        found.append(pd.DataFrame({"node": nodes >> 48 << 48 | nodes & 255, "zeros": zeros, "ones": ones, "weighted": weighted}))
    return pd.concat(found).groupby("node", as_index=False).sum()


def upper_tree(sums: pd.DataFrame) -> np.ndarray:
    """``above``, ``before`` and ``left`` for every one-byte context and node, at 256 * context + node."""
    nodes, zeros, ones, weighted = (sums[name].to_numpy() for name in ("node", "zeros", "ones", "weighted"))
    *_, levels = climb(nodes, zeros, ones, weighted, (1, 0))
    roots = len(levels[-1][1])
    state = np.zeros((3, 65536))
    state[:, nodes >> 40 | nodes & 255] = descend(levels, np.full(roots, 0.5), np.zeros(roots), np.ones(roots))
    return state


def _chances(keys: np.ndarray, n: np.ndarray, depth: int, shorter: Callable[[int, np.ndarray], Iterable[np.ndarray]]) -> np.ndarray:
    """``log_chances`` from contexts of ``depth`` bytes on; ``shorter`` has what ``descend`` takes for a decision's nodes."""
    log_p = np.zeros(len(keys))
    for own in _stretches(keys, depth):
        if own.stop - own.start > STRETCH_KEYS and depth < DEPTH:
            known = []
            for k, below in enumerate(_tops(keys[own], n[own], depth + 1)):
                nodes, *_, levels = climb(*below, (depth,))
                known.append((below[0], np.stack(descend(levels, *shorter(k, nodes)))))
            log_p[own] = _chances(keys[own], n[own], depth + 1, lambda k, nodes: known[k][1][:, np.searchsorted(known[k][0], nodes)])
        else:
            for k, (bit, (nodes, *_, levels)) in enumerate(_steps(keys[own], n[own], depth)):
                one = descend(levels, *shorter(k, nodes))[0]
                log_p[own] += np.log10(np.where(bit == 1, one, 1 - one))
    return log_p


def log_chances(keys: np.ndarray, n: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Log10 probability of every key's byte after its context; keys never seen in training have ``n`` 0."""
    return _chances(keys, n, 2, lambda _, nodes: upper[:, nodes >> 48 << 8 | nodes & 255])


def _score_block(docs: pd.DataFrame, model: pd.DataFrame, mass: float, ends: int) -> pd.DataFrame:
    """Scores of a block's texts from the answers to what it asked."""
    values = {}
    for kind, dtype in ((_CONTEXT, np.float64), (_WORD, np.int64)):
        own = model[model["kind"] == kind]
        keys = np.concatenate([np.zeros(0, dtype=np.int64), *map(_unpack, own["keys"])])
        found = np.concatenate([np.zeros(0, dtype=dtype), *(_unpack(v, dtype) for v in own["found"])])
        order = np.argsort(keys, kind="stable")
        values[kind] = keys[order], found[order]
    (keys, log_p), (words, word_n) = values[_CONTEXT], values[_WORD]
    cost = lambda n: np.log10((n + 0.5) / mass)
    out = []
    for first, texts in chunks(docs["text"], STRETCH_BYTES):
        own, begins = byte_keys(texts)
        order = np.argsort(own)
        own = own[order]
        new = _firsts(own)
        each = log_p[np.searchsorted(keys, own[new])][np.cumsum(new) - 1]
        text_of = np.repeat(np.arange(len(texts)), np.diff(begins))
        found, offsets = hash_words(texts)
        n = word_n[np.searchsorted(words, found.view(np.int64))]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
        rows = docs.iloc[first : first + len(texts)]
        out.append(pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy(),
            "held_out": ~rows["train"].to_numpy(dtype=bool),
            "n_tokens": np.diff(offsets) + 1,
            "n_known": sums(n > 0) + int(ends > 0),
            "base_score": sums(cost(n)) + cost(ends),
            "score": np.bincount(text_of[order], each, len(texts)),
            "n_bytes": np.diff(begins),
        }))
    return pd.concat(out)


def score_documents(docs: DataFrame, train: Column, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Log10 probabilities of every text under a model of the rows where ``train`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z count as a-z, a null text as
    empty, and a null ``train`` as false.  Returns a row per row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (those that training texts hold), ``train_tokens``, ``base_score``
    (single tokens, smoothed), ``score`` (context-tree weighting over all bytes and the end) and
    ``bits_per_byte``.  Without training rows every byte costs eight bits; without rows there are none.
    A text is held whole by one task, at about a hundred bytes of memory for each of its own.
    """
    id_type = docs.schema["doc_id"].dataType
    # Ids travel as text: pandas would turn whole numbers beside a null into floats.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size, ends = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count_if("train")).first()
    blocks = math.ceil((size + 1) / block_chars)
    pieces = min(MAX_PIECES, 8 * math.ceil(math.sqrt(blocks)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    asked = stored(rows.groupBy("block").applyInPandas(lambda block: _block_keys(block, pieces), f"{_PACKED}, block long"))

    counts, parts = asked.withColumnRenamed("block", "part"), blocks
    while parts > 1:
        parts = math.ceil(parts / MERGED_BLOCKS)
        counts = counts.withColumn("part", F.pmod("part", F.lit(parts)))
        counts = counts.groupBy("kind", "piece", "part").applyInPandas(_merge_rows, f"{_PACKED}, part long")
    counts = stored(counts.drop("part"))
    words, distinct = counts.where(F.col("kind") == _WORD).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    total = words + ends
    mass = total + 0.5 * (distinct + int(ends > 0) + 1)
    sums = counts.where(F.col("kind") == _CONTEXT).groupBy("piece").applyInPandas(_upper_sums, "node long, zeros double, ones double, weighted double")
    upper = upper_tree(sums.groupBy("node").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "weighted")]).toPandas())

    def answer(piece: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        keys, n = _unpack(piece["keys"].iloc[0]), _unpack(piece["n"].iloc[0])
        known = log_chances(keys, n, upper) if piece["kind"].iloc[0] == _CONTEXT else n
        found = [_pack(known[np.searchsorted(keys, _unpack(own))]) for own in asking["keys"]]
        return asking[["block", "kind", "keys"]].assign(found=found)

    load = asked.groupBy("kind", "piece").agg(F.sum("size").alias("asked")).join(counts.select("kind", "piece", "size"), ["kind", "piece"])
    load = load.select("kind", "piece", F.ceil(F.col("asked") / F.greatest("size", F.lit(SLOT_KEYS))).cast("int").alias("slots"))
    load = F.broadcast(load)  # two rows for each of at most MAX_PIECES pieces
    slot = ["kind", "piece", "slot"]
    copies = counts.join(load, ["kind", "piece"]).select("kind", "piece", "keys", "n", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    asking = asked.join(load, ["kind", "piece"]).select("kind", "piece", "block", "keys", F.pmod(F.hash("block"), "slots").alias("slot"))
    # A copy that nobody asks gives no rows.
    answers = copies.groupBy(*slot).cogroup(asking.groupBy(*slot)).applyInPandas(answer, "block long, kind int, keys binary, found binary")
    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long"
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda d, m: _score_block(d, m, mass, ends), schema)
    bits = -F.col("score") / (math.log10(2) * F.col("n_bytes"))
    return scored.select(F.col("doc_id").cast(id_type).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"))
