"""Byte-pair encoding and decoding with a lexicon of frequent words.

The frequent words of the corpus are merged once and compiled, with their ids, into an automaton
that tasks map into memory.  All other words are merged exactly where they occur.  The vocabulary
is a file of the ``tokenizers`` library: BPE over byte symbols with a word-end suffix.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.llm.lexicon import build_automaton, find_words
from tablewarden.llm.texts import map_texts
from tablewarden.session import scratch_dir

LEXICON_WORDS = 100_000
LEXICON_MIN_COUNT = 3
CACHED_WORDS = 200_000
_LONG_RUN = 64
_NO_PAIR = 1 << 40
_SPACES = "[\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


class WordVocabulary:
    """Splits texts into words and merges words into ids, as a vocabulary file says."""

    def __init__(self, source: str):
        import regex

        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError("the vocabulary must be a BPE model with a word-end suffix and no decoder")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {v: k for k, v in (self.ids | self.special).items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): (k, self.ids[a + b]) for k, (a, b) in enumerate(pairs)}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = iter(range(256, 512))
        letters = [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]
        self.inner = [self.ids[c] for c in letters]
        self.last = [self.ids[c + model["end_of_word_suffix"]] for c in letters]
        self.parts = regex.compile(split.replace("\\s", _SPACES[1:-2]) + "|\n").findall
        self.gaps = regex.compile(_SPACES)
        order = sorted((a << 32 | b, rank, made) for (a, b), (rank, made) in self.ranks.items())
        self.pair_keys, self.pair_ranks, _ = np.array(order, dtype=np.int64).T
        self.pair_made = np.zeros(len(pairs), dtype=np.int64)
        self.pair_made[self.pair_ranks] = [made for _, _, made in order]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def words_of(self, text: str) -> list[str]:
        """``text`` cut at white space.  No id crosses such a cut, so each word can be encoded alone."""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python, but not to the vocabulary
            return [w for w in self.gaps.split(text) if w]
        return text.split()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: its runs of letters, digits and runs of signs are merged one by one.

        The words are split together, a line feed apart, since none holds white space.
        """
        pieces: list[str | int] = []
        for text in self.marks.split("\n".join(words)):
            if text in self.special:
                pieces.append(self.special[text])
            else:
                pieces += self.parts(self._normal(text))
        runs = [piece for piece in set(pieces) if isinstance(piece, str) and piece != "\n"]
        merged: dict[str | int, list[int]] = {k: [k] for k in self.special.values()}
        merged.update(zip(runs, self.merge_runs([run.encode("utf-8", "surrogatepass") for run in runs]), strict=True))
        own: list[int] = []
        out = [own]
        for piece in pieces:
            if piece == "\n":
                own = []
                out.append(own)
            else:
                own += merged[piece]
        return out[: len(words)]

    def merge_runs(self, runs: list[bytes]) -> list[list[int]]:
        """The ids of each run: its pair of lowest rank merges first, from the left, until none is left.

        Runs of like length are merged side by side, a row each, one merge of every row at a time.
        """
        out: list[list[int]] = [[] for _ in runs]
        sizes = np.array([len(run) for run in runs], dtype=np.int64)
        by_size = np.argsort(sizes, kind="stable")
        limits = np.searchsorted(sizes[by_size], [1, 9, 17, 33, _LONG_RUN + 1])
        for first, end in zip(limits[:-1], limits[1:], strict=True):
            own = by_size[first:end]
            if len(own):
                for k, ids in zip(own.tolist(), self._merge_rows([runs[k] for k in own], sizes[own]), strict=True):
                    out[k] = ids
        for k in by_size[limits[-1] :].tolist():
            out[k] = self._merge_long([self.inner[b] for b in runs[k][:-1]] + [self.last[runs[k][-1]]])
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == wanted) & (right >= 0), self.pair_ranks[at], _NO_PAIR)

    def _merge_rows(self, runs: list[bytes], sizes: np.ndarray) -> list[list[int]]:
        width, rows = int(sizes.max()), np.arange(len(runs))
        parts = np.full((len(runs), width + 2), -1, dtype=np.int64)
        inside = np.arange(width) < sizes[:, None]
        data = np.frombuffer(b"".join(runs), dtype=np.uint8)
        parts[:, :width][inside] = np.array(self.inner)[data]
        parts[rows, sizes - 1] = np.array(self.last)[data[np.cumsum(sizes) - 1]]
        ranks = np.full((len(runs), width + 2), _NO_PAIR, dtype=np.int64)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        done: list[list[int]] = [[] for _ in runs]
        while True:
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            over = rank == _NO_PAIR
            for k, ids in zip(rows[over].tolist(), parts[over].tolist(), strict=True):
                done[k] = ids[: ids.index(-1)]
            if over.all():
                return done
            rows, parts, ranks, best, rank = rows[~over], parts[~over], ranks[~over], best[~over], rank[~over]
            here = np.arange(len(rows))
            columns = np.arange(parts.shape[1])
            columns = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            parts, ranks = np.take_along_axis(parts, columns, axis=1), np.take_along_axis(ranks, columns, axis=1)
            parts[here, best] = self.pair_made[rank]
            ranks[here, best] = self._ranks(parts[here, best], parts[here, best + 1])
            later = np.flatnonzero(best > 0)
            ranks[later, best[later] - 1] = self._ranks(parts[later, best[later] - 1], parts[later, best[later]])

    @staticmethod
    def _normal(text: str) -> str:
        # Letters are lowered one by one, so a capital sigma never becomes a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for one long run, with a queue of its pairs."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(*self.ranks[pair], k, pair) for k, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, made, k, pair = heapq.heappop(queue)
            right = after[k] if parts[k] >= 0 else -1
            if right < 0 or (parts[k], parts[right]) != pair:
                continue
            parts[k], parts[right], after[k] = made, -1, after[right]
            if after[k] >= 0:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] >= 0 and (new := (parts[left], parts[after[left]])) in self.ranks:
                    heapq.heappush(queue, (*self.ranks[new], left, new))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> WordVocabulary:
    return WordVocabulary(source)


def _count_words(batches: Iterator[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    words_of, seen = _vocabulary(source).words_of, Counter()

    def table() -> Iterator[pa.RecordBatch]:
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
            seen.clear()

    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(words_of(text or ""))
            if len(seen) > 2 * CACHED_WORDS:
                yield from table()
    yield from table()


def build_lexicon(docs: DataFrame, source: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of all ``docs``; returns the name of the shared file."""
    spark = docs.sparkSession
    counts = docs.select("text").mapInArrow(lambda b: _count_words(b, source), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= LEXICON_MIN_COUNT).orderBy(F.desc("n"), "word").limit(size).select("word").toPandas()["word"]
    words = sorted((w.encode("utf-8", "surrogatepass"), w) for w in top)
    ids = _vocabulary(source).encode_words([w for _, w in words])
    automaton = build_automaton([data for data, _ in words])
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.array([i for own in ids for i in own], dtype=np.int64)
    return _share(spark, np.concatenate([[len(automaton), len(words)], automaton, ends, flat]).astype("<i8"))


def _share(spark: SparkSession, values: np.ndarray) -> str:
    """Write an array to the shared folder and have Spark bring it to every executor."""
    path = scratch_dir(spark, "lexicon")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop)
    try:
        data = values.tobytes()
        for k in range(0, len(data), 1 << 20):
            stream.write(bytearray(data[k : k + (1 << 20)]))
    finally:
        stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _packed(ids: list[list[int]]) -> list[bytes]:
    data = np.fromiter(chain.from_iterable(ids), dtype="<i8").tobytes()
    ends = [0, *accumulate(8 * len(own) for own in ids)]
    return [data[first:end] for first, end in pairwise(ends)]


def _encoder(source: str, file: str, decoded: bool) -> Callable[[list[bytes]], list[pa.Array]]:
    """What a task needs to encode texts: the mapped lexicon, and the ids of words it has met."""
    vocabulary = _vocabulary(source)
    stored = np.asarray(np.memmap(SparkFiles.get(file), dtype="<i8", mode="r"))
    edges, n = int(stored[0]), int(stored[1])
    automaton, ends, flat = stored[2 : 2 + edges], stored[2 + edges : 3 + edges + n], stored[3 + edges + n :]
    flat = memoryview(flat.view(np.uint8))
    known: dict[str, bytes] = {}  # the ids of a word, eight bytes each

    def encode(texts: list[bytes]) -> list[pa.Array]:
        split = [vocabulary.words_of(text.decode()) for text in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*split).difference(known))
        places = find_words(automaton, [w.encode() for w in new])
        found = np.flatnonzero(places >= 0)
        limits = zip((ends[places[found]] * 8).tolist(), (ends[places[found] + 1] * 8).tolist(), strict=True)
        known.update((new[k], bytes(flat[first:end])) for k, (first, end) in zip(found.tolist(), limits, strict=True))
        unseen = [new[k] for k in np.flatnonzero(places < 0).tolist()]
        known.update(zip(unseen, _packed(vocabulary.encode_words(unseen)), strict=True))
        packed = [b"".join(map(known.__getitem__, words)) for words in split]
        ids = np.frombuffer(b"".join(packed), dtype="<i8").astype(np.int32)
        bounds = np.cumsum([0, *(len(own) // 8 for own in packed)])
        arrays = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
        if decoded:
            arrays.append(pa.array([_decoded(ids[a:b], vocabulary) for a, b in pairwise(bounds.tolist())], pa.string()))
        return arrays

    return encode


def _decoded(ids: np.ndarray, vocabulary: WordVocabulary) -> str:
    return " ".join(map(vocabulary.names.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary_file: str, lexicon_words: int = LEXICON_WORDS, decoded: bool = False) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int) in place of ``text``.

    ``vocabulary_file`` is read on the driver.  Special tokens written out in a text become their ids,
    and none is added.  A null or empty text has no ids.  Every row is encoded by its text alone; a
    column named ``ids`` is replaced and all others stay.  With ``decoded``, the column of that name holds
    the text that the ids stand for, to check a round trip without another pass.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        source = file.read()
    lexicon = build_lexicon(docs, source, lexicon_words)
    added = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return map_texts(docs, lambda: _encoder(source, lexicon, decoded), added, keep_text=False)


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with the column ``text`` in place of ``ids``: the tokens' names with a space between."""
    with open(vocabulary_file, encoding="utf-8") as file:
        source = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(source)
        for batch in batches:
            texts = [_decoded(ids.values.to_numpy(), vocabulary) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(texts, pa.string())], names=[*others, "text"])

    rows = encoded.drop("text")
    others = [name for name in rows.columns if name != "ids"]
    schema = StructType([rows.schema[name] for name in others]).add("text", "string")
    return rows.mapInArrow(decode, schema)
