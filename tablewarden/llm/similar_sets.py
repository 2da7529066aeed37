"""Exact confirmation of similar texts inside one group of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from tablewarden.llm.shingles import shingle_sets


def connect_group(ids: np.ndarray, texts: list[str | None], ratio: tuple[int, int], agreement: Callable[[int], np.ndarray]) -> pd.DataFrame:
    """Links ``a``, ``b`` that connect all texts which similar shingle sets connect.

    ``agreement(k)`` tells for each text before the ``k``-th how promising the pair is, and 0 for those
    to leave out.  Pairs that links connect already are not compared.
    """
    return pd.DataFrame(connect_sets(ids, list(shingle_sets(texts)), ratio, agreement), columns=["a", "b"], dtype="int64")


def connect_sets(ids: np.ndarray, sets: list[np.ndarray], ratio: tuple[int, int], agreement: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """The links of :func:`connect_group` for texts whose shingle sets are known."""
    near, whole = ratio
    sizes = np.array([len(x) for x in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(len(numbers), dtype=bool)
    root = np.arange(len(ids))
    links = []

    def join(k: int, partners: np.ndarray) -> bool:
        begins = np.concatenate([[0], np.cumsum(sizes[partners])[:-1]])
        both = np.add.reduceat(present[np.concatenate([sets[j] for j in partners])].astype(np.int64), begins)
        found = partners[whole * both >= near * (sizes[partners] + sizes[k] - both)]
        links.extend((ids[k], ids[found[j]]) for j in np.unique(root[found], return_index=True)[1])  # one for each component
        root[np.isin(root, root[found])] = k
        return len(found) > 0

    for k in range(1, len(ids)):
        hope = np.where((sizes[:k] * whole >= sizes[k] * near) & (sizes[k] * whole >= sizes[:k] * near) & (sizes[:k] > 0), agreement(k), 0)
        partners = np.flatnonzero(hope)
        partners = partners[np.argsort(-hope[partners], kind="stable")]
        present[sets[k]] = True
        while len(partners):  # the most promising of each component first, then whatever is still apart
            _, first = np.unique(root[partners], return_index=True)
            some = join(k, partners[first])
            partners = np.delete(partners, first)
            partners = partners[root[partners] != k]
            if len(partners) and not some:
                join(k, partners)
                break
        present[sets[k]] = False
    return links


def similar_pairs(batches: Iterator[pd.DataFrame], ratio: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """The rows ``a``, ``b`` whose ``text_a`` and ``text_b`` have similar shingle sets."""
    near, whole = ratio
    for batch in batches:
        keep = []
        for x, y in zip(shingle_sets(list(batch["text_a"])), shingle_sets(list(batch["text_b"])), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both > 0 and whole * both >= near * (len(x) + len(y) - both))
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]
