"""A minimal acyclic automaton that maps words to numbers, held in flat arrays.

Words that end alike share states.  Every edge carries how many words precede those behind it, so
the sum along a word's path is the word's place in sorted order.  The arrays live in one file that
all Python processes of a machine map into memory.
"""

from __future__ import annotations

import numpy as np


def build_automaton(words: list[bytes]) -> np.ndarray:
    """Compile sorted distinct ``words`` (not empty) to edges: state * 256 + byte, target, words before, final."""
    states: dict[tuple, int] = {}
    nodes: list[tuple] = []
    counts: list[int] = []
    path: list[list] = [[False, []]]  # for each open state: whether a word ends there, and its edges

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, *edges)
            if key not in states:
                states[key] = len(nodes)
                nodes.append(key)
                counts.append(int(final) + sum(counts[target] for _, target in edges))
            if path:
                path[-1][1][-1] = (path[-1][1][-1], states[key])

    last = b""
    for word in words:
        common = 0
        while common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        close(common + 1)
        for byte in word[common:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    start, edges = len(nodes) - 1, []
    for state, (final, *out) in enumerate(nodes):
        before = int(final)
        for byte, target in out:
            edges.append((state << 8 | byte, target, before, int(nodes[target][0])))
            before += counts[target]
    table = np.array(edges, dtype=np.int64).reshape(-1, 4).T
    return np.concatenate([[start, table.shape[1]], table.ravel()]).astype(np.int64)


def find_words(automaton: np.ndarray, words: list[bytes]) -> np.ndarray:
    """The number of each word, or -1 for one that the automaton doesn't hold."""
    start, n = int(automaton[0]), int(automaton[1])
    keys, targets, before, final = automaton[2:].reshape(4, n)
    found = np.full(len(words), -1, dtype=np.int64)
    if not n or not words:
        return found
    lengths = np.array([len(w) for w in words])
    offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    active = np.flatnonzero(lengths > 0)
    state, number = np.full(len(active), start, dtype=np.int64), np.zeros(len(active), dtype=np.int64)
    depth = 0
    while len(active):
        wanted = state << 8 | data[offsets[active] + depth]
        edge = np.minimum(np.searchsorted(keys, wanted), n - 1)
        here = keys[edge] == wanted
        active, edge, number = active[here], edge[here], number[here] + before[edge[here]]
        state, depth = targets[edge], depth + 1
        ended = lengths[active] == depth
        done = ended & (final[edge] == 1)
        found[active[done]] = number[done]
        active, state, number = active[~ended], state[~ended], number[~ended]
    return found
