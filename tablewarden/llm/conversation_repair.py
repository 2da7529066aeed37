"""Repair of conversations whose turns are missing, repeated, empty or cut off, at the least cost.

A repaired conversation holds at most one system turn, at its start, and then pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted, or inserted without text.

Which edits are best depends only on a conversation's signature: one sign per turn for its role and
fault.  Conversations that end alike share all work on their ends.  The distinct signatures are sorted
from their last sign on, so a walk through them meets every shared ending, a node of a suffix-sharing
automaton, once; the costs from there to the end are computed once for each state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs; a cut-off turn that stays costs ``CUT_OFF`` more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
FILLED = r"[^\x20\x09-\x0D]"

#: States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after the role that an insertion or a new role adds, which is the only one allowed there.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: A turn that has to go; other turns have their role's initial, a capital one if cut off.
_GONE = "-"


def _settled(own: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Add insertions to the best (cost, edit, next state) of every state; ties go to the earlier letter."""
    best = list(own)
    for _ in range(3):  # an insertion leads on to at most two more before a turn is taken
        best = [min(own[state], (INSERT + best[_NEXT[state]][0], "I", _NEXT[state])) for state in range(4)]
    return best


_END = _settled([(0, "", _BEGIN), (10**9, "", _SYSTEM), (10**9, "", _USER), (0, "", _ASSISTANT)])


def _node(sign: str, after: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The best edit in every state for a turn with ``sign``, given those of the next turn."""
    own = []
    for state in range(4):
        options = [(DELETE + after[state][0], "D", state)]
        if sign != _GONE:
            extra = CUT_OFF if sign.isupper() else 0
            options.append((REROLE + extra + after[_NEXT[state]][0], "R", _NEXT[state]))
            kept = {"u": _USER, "a": _ASSISTANT}.get(sign.lower())
            if sign.lower() == "s" and state == _BEGIN:
                options.append((KEEP + extra + after[_SYSTEM][0], "K", _SYSTEM))
            elif kept == _NEXT[state]:
                options.append((KEEP + extra + after[kept][0], "K", kept))
        own.append(min(options))
    return _settled(own)


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits for signatures that arrive sorted from their ends."""
    ending, nodes = "", [_END]  # nodes[k] belongs to the last k signs
    for batch in batches:
        rows = []
        for signature in batch["signature"]:
            signs = signature[::-1]
            same = next((k for k, (a, b) in enumerate(zip(signs, ending, strict=False)) if a != b), min(len(signs), len(ending)))
            del nodes[same + 1 :]
            for sign in signs[same:]:
                nodes.append(_node(sign, nodes[-1]))
            ending = signs
            rows.append((signature, nodes[-1][_BEGIN][0], *_edits(nodes)))
        yield pd.DataFrame(rows, columns=["signature", "cost", "audit", "lines"])


def _edits(nodes: list[list[tuple[int, str, int]]]) -> tuple[str, list[dict]]:
    """Follow the best edits from the first turn on: their letters, and the turns that they leave."""
    letters, lines, state, left = [], [], _BEGIN, len(nodes) - 1
    while (edit := nodes[left][state])[1]:
        _, letter, state = edit
        letters.append(letter)
        if letter != "D":
            turn = None if letter == "I" else len(nodes) - 1 - left
            lines.append({"turn": turn, "role": None if letter == "K" else _ROLES[state]})
        left -= letter != "I"
    return "".join(letters), lines


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of every distinct ``signature``.

    Returns ``signature``, ``cost``, ``audit`` (the edits' initials in order; of equally cheap ones the first in
    ASCII order) and ``lines``: the turns that remain, each with its number (null: inserted) and its new role
    (null: unchanged).
    """
    by_ending = signatures.select("signature").distinct().orderBy(F.reverse("signature"))
    return by_ending.mapInPandas(_plans, "signature string, cost long, audit string, lines array<struct<turn: int, role: string>>")


def _signed(turns: DataFrame) -> DataFrame:
    """``turns`` with the first fault of each and its sign."""
    turns = turns.withColumn("time", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    fault = (
        F.when(~F.col("text").rlike(FILLED), "blank")
        .when(F.col("time") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return turns.withColumn("fault", F.when(F.col("present"), fault)).withColumn("sign", sign).withColumn("initial", initial)


def _text_of(line: Column, rows: Column) -> Column:
    kept = F.get(rows, line["turn"])
    return F.concat(F.coalesce(line["role"], kept["role"]), F.lit(":"), F.coalesce(kept["text"], F.lit("")))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every conversation of ``turns`` with its faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  ``ids`` may name
    conversations (``conv_id``) that have to appear even if no turn of theirs is left.  Turns are ordered by
    number, nulls first, then by role and text.  Null roles and texts count as one space.

    The first fault of a turn counts: ``blank`` without anything but white space, ``duplicate`` if its role and
    text came earlier in the conversation, ``truncated`` if it does not end in a full stop, exclamation
    or question mark.  Blank and duplicate turns have to go.  Returns ``conv_id`` and

    * ``gaps``, the turn numbers missing between the lowest and the highest,
    * ``blank``, ``duplicate`` and ``truncated``, the number of turns with that fault,
    * ``illegal``, the neighbouring turns that are not system-user, user-assistant or assistant-user,
    * ``cost``, ``audit`` and ``repaired`` (``role:text`` lines).

    A conversation without turns has zeros and empty texts.  Its turns are held by one task together,
    as is its repaired text.
    """
    blank = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"), F.lit(True).alias("present"))
    if ids is not None:
        absent = [F.lit(None).cast(kind) for kind in ("long", "string", "string")]
        rows = rows.union(ids.select("conv_id", *absent, F.lit(False)).distinct())
    signed = _signed(rows.repartition("conv_id"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    listed = F.when(F.col("present"), F.struct("turn", "role", "text", "time", "sign", "initial"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    grouped = signed.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"), F.sort_array(F.collect_list(listed)).alias("rows")
    )
    pairs = F.zip_with("rows", F.slice("rows", 2, F.greatest(F.size("rows"), F.lit(1))), lambda a, b: F.concat(a["initial"], b["initial"]))
    grouped = grouped.withColumn("illegal", F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long"))
    grouped = grouped.withColumn("signature", F.array_join(F.transform("rows", lambda r: r["sign"]), ""))
    planned = grouped.join(plan_repairs(grouped), "signature")
    repaired = F.array_join(F.transform("lines", lambda line: _text_of(line, F.col("rows"))), "\n")
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("repaired"))


def repair_digests(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """:func:`repair_conversations` with a digest in place of the repaired text."""
    made = repair_conversations(turns, ids)
    return made.withColumn("repaired_sha256", F.sha2("repaired", 256)).drop("repaired")
