"""Conversation repair against a search over all edits.  All chat turns are made up for the tests."""

import heapq
import random
import re
from collections import defaultdict

from tablewarden.llm.conversation_repair import repair_conversations, repair_digests

TURN = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(turns):
    """The cheapest edits of sorted (role, text) turns, found by trying them in order of cost."""
    seen, signs = set(), []
    for role, text in turns:
        gone = not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen
        cut = not gone and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"
        signs.append((gone, cut))
        seen.add((role, text))
    started = re.compile(r"(s?(ua)*u?)?\Z")
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, k, lines = heapq.heappop(queue)
        roles = "".join(line[:1] for line in lines)
        if k == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        options = [(5, "I", 0, f"{role}:") for role in ("user", "assistant")] if len(lines) < 2 * len(turns) + 2 else []
        if k < len(turns):
            (role, text), (gone, cut) = turns[k], signs[k]
            options.append((2, "D", 1, None))
            if not gone:
                options += [(1 + 5 * cut, "R", 1, f"{new}:{text}") for new in ("user", "assistant")] + [(5 * cut, "K", 1, f"{role}:{text}")]
        for more, letter, step, line in options:
            after = (cost + more, audit + letter, k + step, lines if line is None else (*lines, line))
            if after not in done and started.match("".join(own[:1] for own in after[3])):
                done.add(after)
                heapq.heappush(queue, after)


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", " ", "", None, "What?\n", "é."]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["user", "assistant", "system", "tool", None, "user"]), rng.choice(texts), "x") for conv in range(150) for _ in range(rng.randrange(1, 6))]
    rows += rng.sample(rows, 80)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURN).repartition(4)).collect()}
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(own)
    for conv, turns in own.items():
        turns.sort()
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
        numbers = {t for t, _, _ in turns if t >= 0}
        row = found[conv]
        assert (row.cost, row.audit, row.repaired) == plain_repair([t[1:] for t in turns])
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_faults_of_a_written_conversation(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 1, "user", "Hi!", ""), (1, 3, "assistant", "I was", ""), (1, 4, "user", " ", "")]
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    first, empty = sorted(repair_conversations(spark.createDataFrame(rows, TURN), ids).collect())
    assert tuple(first) == (1, 1, 1, 1, 1, 1, 8, "RRDDD", "user:Be kind.\nassistant:Hi!")
    assert tuple(empty) == (2, 0, 0, 0, 0, 0, 0, "", "")


def test_long_and_missing_conversations(spark):
    rows = [(None, k, "user" if k % 2 else "assistant", f"Turn {k}.", None) for k in range(3001)]
    (row,) = repair_conversations(spark.createDataFrame(rows, TURN)).collect()
    assert (row.conv_id, row.cost, row.audit) == (None, 2, "D" + "K" * 3000)
    assert repair_digests(spark.createDataFrame([], TURN)).count() == 0
