"""Deep-shallow sorting of text suffixes, to a fixed depth.

A multikey quicksort orders the suffixes by their first bytes, eight at a
time.  Groups that still share a long prefix at the shallow depth are left to
blind tries, which branch on single bits and compare each suffix with one
other only.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 40


def words_at(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """The eight bytes at each position as one big-endian integer; all positions by default."""
    words = np.ndarray(max(len(data) - 7, 0), dtype=">u8", buffer=data, strides=(1,))
    return (words if at is None else words[at]).astype(np.uint64)


def blind_trie_order(keys: list[int]) -> tuple[list[int], list[bool]]:
    """Indices of ``keys`` in sorted order, and whether each key differs from the one before.

    An inner node is ``[bit, low, high]``; a leaf is a list of equal keys'
    indices behind ``-1``.
    """
    root = [-1, 0]
    for i, key in enumerate(keys[1:], 1):
        node = root
        while node[0] >= 0:
            node = node[2 if key >> node[0] & 1 else 1]
        differ = (key ^ keys[node[1]]).bit_length() - 1
        if differ < 0:
            node.append(i)
            continue
        parent, node = None, root
        while node[0] > differ:
            parent, node = (node, 2 if key >> node[0] & 1 else 1), node[2 if key >> node[0] & 1 else 1]
        branch = [differ, node, [-1, i]] if key >> differ & 1 else [differ, [-1, i], node]
        if parent:
            parent[0][parent[1]] = branch
        else:
            root = branch
    order, new, waiting = [], [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] >= 0:
            waiting += [node[2], node[1]]
        else:
            order += node[1:]
            new += [True] + [False] * (len(node) - 2)
    return order, new


def sort_suffixes(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` starting at ``at`` by their first ``depth`` bytes.

    Returns the order, and for each suffix in order whether it differs from
    the one before.  ``depth`` is more than ``SHALLOW``, and every suffix has
    that many bytes.
    """
    order, new = np.arange(len(at)), np.zeros(len(at), dtype=bool)
    new[:1] = True
    for reached in range(0, SHALLOW, 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        group = np.cumsum(new)[tied]
        word = words_at(data, at[order[tied]] + reached)
        sort = np.lexsort((word, group))
        order[tied], word = order[tied][sort], word[sort]
        new[tied[1:]] |= word[1:] != word[:-1]
    tied = np.flatnonzero(~new)
    here, before = at[order[tied]], at[order[tied - 1]]
    same = np.ones(len(tied), dtype=bool)
    for reached in {*range(SHALLOW, depth - 7, 8), depth - 8}:
        same &= words_at(data, here + reached) == words_at(data, before + reached)
    starts = np.append(np.flatnonzero(new), len(at))
    for group in np.unique(np.searchsorted(starts, tied[~same], side="right") - 1):
        low, high = starts[group], starts[group + 1]
        members = order[low:high]
        keys = [int.from_bytes(data[p + SHALLOW:p + depth].tobytes()) for p in at[members]]
        sort, changed = blind_trie_order(keys)
        order[low:high], new[low:high] = members[sort], changed
    return order, new
