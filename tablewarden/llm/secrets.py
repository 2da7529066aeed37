"""Secrets in texts: fixed patterns, and a linear-chain conditional random field beside them.

The field tags each word as outside, begin or inside of a secret from its shape, the shapes of its
neighbours and how code-like the text is.  It learns from short pieces of texts in which the patterns found
secrets.  In copies of these pieces the secret is replaced by one of another form, with another name or none before it, so
that the field learns what secrets look like rather than the patterns' own words.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.texts import map_texts

SAMPLE_PIECES = 400
#: Texts that are searched for pieces, at most, and the length of a piece.
SEARCHED_TEXTS = 50_000
PIECE_CHARS = 900
KINDS = ("assign", "access", "hex", "tagged")
SPANS = "array<struct<kind:string,start:int,end:int>>"
HINT = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = re.compile(r"(?i)passw|pwd|secret|token|api.?key|auth|credential|bearer")
_WORDS = re.compile(r"\S+")
#: Places where digits follow letters or letters digits, or where a capital follows a small letter.
_CHANGES = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
_FACTORS = (5, 8, 4, 5, 2)  # length, letter cases and digits, changes between them, signs, telling names
_CLASSES = int(np.prod(_FACTORS))
_OUTSIDE, _BEGIN, _INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by start and then by kind; offsets count code points."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


class _Shapes(dict):
    """The shape class of each word, computed when a word is first met."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(".,;:!?()\"'`")
        core = re.split("[=:]", bare)[-1]  # in name=value, the value
        size = (len(core) > 3) + (len(core) > 7) + (len(core) > 15) + (len(core) > 31)
        cases = (core != core.upper()) * 4 + (core != core.lower()) * 2 + any("0" <= c <= "9" for c in core)
        changes = len(_CHANGES.findall(core))
        mixed = (changes > 0) + (changes > 2) + (changes > 5)
        marks = 1 if "=" in word or ":" in word[:-1] else 2 if word[0] in "\"'`" else 3 if word[-1] == ":" else 0 if bare.isalnum() else 4
        code = int(np.ravel_multi_index((size, cases, mixed, marks, bool(_NAMES.search(word))), _FACTORS))
        if len(self) > 500_000:
            self.clear()
        self[word] = code
        return code


def _features() -> np.ndarray:
    """For each shape class, and for no word, the features it has: each factor alone, and some pairs of them."""
    size, cases, mixed, marks, named = np.unravel_index(np.arange(_CLASSES), _FACTORS)
    columns = [(size, 5), (cases, 8), (mixed, 4), (marks, 5), (named, 2), (size * 4 + mixed, 20), (cases * 4 + mixed, 32), (named * 5 + marks, 10)]
    table = np.concatenate([np.eye(n)[values] for values, n in columns], axis=1)
    return np.pad(table, ((0, 1), (0, 1))) + np.pad(np.ones((1, 1)), ((_CLASSES, 0), (table.shape[1], 0)))


_FEATURES = _features()


def _code_like(codes: np.ndarray) -> int:
    """1 if over a fiftieth of a text's words hold ``=``, ``:`` or quotes."""
    return int(np.mean(np.isin(codes // 2 % 5, (1, 2))) > 0.02) if len(codes) else 0


class TokenTagger:
    """Weights of the field: by shape of the word before, the word and the word after; by text; by step."""

    def __init__(self) -> None:
        self.shape = np.zeros((3, _CLASSES + 1, 3))
        self.text = np.zeros((2, 3))
        self.step = np.zeros((3, 3))

    def emissions(self, codes: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
        """Scores of the tags of words along the last axis; ``_CLASSES`` stands for no word."""
        edge = np.full((*codes.shape[:-1], 1), _CLASSES)
        around = np.concatenate([edge, codes, edge], axis=-1)
        text = self.text[kind]
        return self.shape[0][around[..., :-2]] + self.shape[1][codes] + self.shape[2][around[..., 2:]] + (text[:, None] if text.ndim > 1 else text)

    def fit(self, codes: np.ndarray, tags: np.ndarray, kind: np.ndarray, rounds: int = 150, rate: float = 0.3) -> TokenTagger:
        """Raise the likelihood of ``tags`` (one row per window of words) by adaptive gradient steps."""
        weights = np.zeros((3, _FEATURES.shape[1], 3))
        parts = [*weights, self.text, self.step]
        squares = [np.full_like(p, 1e-6) for p in parts]
        rows, n = codes.shape
        edge = np.full((rows, 1), _CLASSES)
        around = np.concatenate([edge, codes, edge], axis=1)
        for _ in range(rounds if rows else 0):
            self.shape = _FEATURES @ weights
            own = self.emissions(codes, kind)
            own, step = np.exp(own - own.max(axis=2, keepdims=True)), np.exp(self.step)
            left, right = np.empty((rows, n, 3)), np.ones((rows, n, 3))
            left[:, 0] = own[:, 0]
            for k in range(1, n):
                value = own[:, k] * (left[:, k - 1] @ step)
                left[:, k] = value / value.sum(axis=1, keepdims=True)
            for k in range(n - 2, -1, -1):
                value = (own[:, k + 1] * right[:, k + 1]) @ step.T
                right[:, k] = value / value.sum(axis=1, keepdims=True)
            chance = left * right
            gap = np.eye(3)[tags] - chance / chance.sum(axis=2, keepdims=True)
            slopes = [-0.01 * p for p in parts]
            for k in range(3):
                by_class = np.zeros((_CLASSES + 1, 3))
                np.add.at(by_class, around[:, k : k + n], gap)
                slopes[k] += _FEATURES.T @ by_class
            np.add.at(slopes[3], kind, gap.sum(axis=1))
            pairs = left[:, :-1, :, None] * step * (own[:, 1:] * right[:, 1:])[:, :, None, :]
            slopes[4] -= (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
            np.add.at(slopes[4], (tags[:, :-1], tags[:, 1:]), 1.0)
            for part, slope, square in zip(parts, slopes, squares, strict=True):
                square += slope * slope
                part += rate * slope / np.sqrt(square)
        self.shape = _FEATURES @ weights
        return self

    def decode(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Word ranges of the secrets on the best path.

        A word is outside for certain if no pair of neighbouring tags could make up for its own
        score; Viterbi's algorithm runs over the stretches between such words, which is exact.
        """
        own, s = self.emissions(codes, _code_like(codes)), self.step
        loss = [np.min(s[:, _OUTSIDE, None] + s[None, _OUTSIDE, :] - s[:, tag, None] - s[None, tag, :]) for tag in (_BEGIN, _INSIDE)]
        open_ = np.flatnonzero((own[:, 0] - own[:, 1] + min(loss[0], 0) <= 0) | (own[:, 0] - own[:, 2] + min(loss[1], 0) <= 0))
        spans = []
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
            score = own[run[0]] + (s[_OUTSIDE] if run[0] else 0)
            back = []
            for k in run[1:]:
                ways = score[:, None] + s
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0) + own[k]
            tag = int(np.argmax(score + (s[:, _OUTSIDE] if run[-1] + 1 < len(codes) else 0)))
            tags = [tag]
            for way in reversed(back):
                tags.append(tag := int(way[tag]))
            for k, tag in zip(run.tolist(), reversed(tags), strict=True):
                if tag == _INSIDE and spans and spans[-1][1] == k:
                    spans[-1] = (spans[-1][0], k + 1)
                elif tag != _OUTSIDE:
                    spans.append((k, k + 1))
        return spans


_SMALL, _CAPITAL, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_ALPHABETS = ("abcdef" + _DIGITS, _SMALL + _DIGITS, _SMALL + _CAPITAL + _DIGITS, _SMALL + _CAPITAL + _DIGITS + "+/-_", _SMALL + _CAPITAL, _CAPITAL + _DIGITS)
_TELLING = ("pwd", "DB_PASSWORD", "auth", "credential", "client_secret", "passw", "bearer", "Authorization")


def _made_up(rng: random.Random) -> tuple[str, str]:
    """A secret, and a like text that is none."""
    draw = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    value = draw(rng.choice(_ALPHABETS), 12, 48)
    if rng.random() < 0.3:
        value = draw(_SMALL, 2, 4) + rng.choice("_-") + value
    joint = rng.choice(("=", "=", ":", ": ", " = ", '="', ': "'))
    kind = rng.random()
    name = draw(_SMALL, 2, 8)
    harmless = f"{name}{joint}{rng.choice((draw(_SMALL, 2, 9), draw(_DIGITS, 1, 4)))}"
    if kind < 0.25:
        return value, harmless
    if kind < 0.5:
        return f"{name}{joint}{value}", harmless
    return f"{rng.choice(_TELLING)}{joint}{rng.choice((value, draw(_SMALL, 6, 14)))}", harmless


def train_tagger(texts: list[str], width: int = 40, copies: int = 6) -> TokenTagger:
    """A tagger from texts whose secrets the fixed patterns mark.

    It sees windows around the first secrets of each text, ``copies`` of each with a made-up secret of another form in its
    place, and as many windows from other places.
    """
    shapes, rng, codes, tags, kind = _Shapes(), random.Random(9), [], [], []

    def add(text: str, spans: list[tuple[int, int]], centres: int) -> None:
        places = [m.span() for m in _WORDS.finditer(text)]
        starts, ends = np.array(places, dtype=np.int64).reshape(-1, 2).T
        marked = np.zeros(len(places) + width, dtype=np.int64)
        for start, end in spans:
            inside = np.flatnonzero((starts < end) & (ends > start))
            marked[inside] = _INSIDE
            marked[inside[0]] = _BEGIN
        shaped = np.array([shapes[text[a:b]] for a, b in places] + [_CLASSES] * width)
        found = np.flatnonzero(marked == _BEGIN)[:3]
        for first in (*np.maximum(found - width // 2, 0), *np.linspace(0, len(places), centres, endpoint=False, dtype=int)):
            codes.append(shaped[first : first + width])
            tags.append(marked[first : first + width])
            kind.append(_code_like(shaped[: len(places)]))

    for text in texts:
        spans = [(start, end) for _, start, end in pattern_spans(text)]
        add(text, spans, 3)
        for _ in range(copies if spans else 0):
            start, end = spans[0][0], max(b for a, b in spans if a < spans[0][1])
            secret, harmless = _made_up(rng)
            before = text[:start].split(" ")
            before.insert(max(0, len(before) - rng.randint(3, 12)), harmless)
            changed = f"{' '.join(before)} {secret}"
            add(changed + re.sub(r"^\S*", "", text[end:]), [(len(changed) - len(secret), len(changed))], 0)
    return TokenTagger().fit(np.array(codes, dtype=np.int64).reshape(-1, width), np.array(tags, dtype=np.int64).reshape(-1, width), np.array(kind, dtype=np.int64))


def _tagged_spans(text: str, tagger: TokenTagger, shapes: _Shapes) -> list[tuple[str, int, int]]:
    words = text.split()
    ranges = tagger.decode(np.array([shapes[w] for w in words], dtype=np.int64)) if words else []
    if not ranges:
        return []
    places = [m.span() for m in _WORDS.finditer(text)]
    out = []
    for first, end in ranges:
        start, stop = places[first][0], places[end - 1][1]
        piece = text[start:stop]
        start += len(piece) - len(piece.lstrip("\"'`([{<"))
        stop -= len(piece) - len(piece.rstrip("\"'`)]}>.,;:!?"))
        if stop > start:
            out.append(("tagged", start, stop))
    return out


def _training_pieces(docs: DataFrame, n: int) -> tuple[list[str], list[str]]:
    """At most ``n`` pieces of texts around secrets that the patterns describe, and as many of any texts.

    Texts are picked by a hash, so that every run learns from the same ones, and cut where they are.
    """
    share = min(1.0, SEARCHED_TEXTS / max(1, docs.count()))
    drawn = docs.where("text <> ''").select("text", F.xxhash64("text").alias("drawn"))
    drawn = drawn.where(F.pmod("drawn", F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    first = F.regexp_instr("text", F.lit(HINT))
    cut = lambda rows, at: rows.select("drawn", F.substr("text", at, F.lit(PIECE_CHARS)).alias("piece"))
    pieces = lambda rows, at: [r["piece"] for r in cut(rows, at).orderBy("drawn", "piece").limit(n).collect()]
    marked = pieces(drawn.withColumn("at", first).where("at > 0"), F.greatest(F.col("at") - PIECE_CHARS // 3, F.lit(1)))
    return marked, pieces(drawn, (F.pmod("drawn", F.length("text")) + 1).cast("int"))


def find_secrets(docs: DataFrame, sample_pieces: int = SAMPLE_PIECES) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    ``docs`` has ``text``; a column named ``secrets`` is replaced and all others stay.  Spans are ordered
    by start and then by kind as in :data:`KINDS`; those of one kind never overlap, and a tagged span
    never overlaps one of a pattern.  A null or empty text has none.  The tagger learns from at most
    ``sample_pieces`` pieces of texts in which a pattern occurs and as many others; without the former it adds
    nothing.
    """
    marked, others = _training_pieces(docs.select("text"), sample_pieces)
    tagger = train_tagger([*marked, *others])

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        shapes = _Shapes()

        def scan(texts: list[bytes]) -> list[pa.Array]:
            found = []
            for text in map(bytes.decode, texts):
                spans = pattern_spans(text)
                for kind, first, end in _tagged_spans(text, tagger, shapes) if text and len(marked) else []:
                    if all(end <= a or first >= b for _, a, b in spans):
                        spans.append((kind, first, end))
                spans.sort(key=lambda x: (x[1], KINDS.index(x[0])))
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return [pa.array(found, pa.list_(span))]

        return scan

    return map_texts(docs, start, f"secrets {SPANS}")


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mask``; spans that overlap become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.when(span["start"] >= state["at"], F.concat(text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.concat(state["done"], between).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(secrets, start, step, lambda s: F.concat(s["done"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
