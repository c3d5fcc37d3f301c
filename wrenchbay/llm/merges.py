"""Byte-pair merges replayed over many words at once.

All words of a batch lie in one array of tokens.  An inverted index leads
from each merge to the places where its pair stands; merges are taken in the
order of their rank, each applied to all its places in a few array
operations, and only the pairs with the touched neighbours are looked up and
indexed anew.  Most words are met again and again, so a batch is the set of
words not met before.
"""

from __future__ import annotations

import heapq

import numpy as np

_NONE = np.int64(1) << 40


class MergeTable:
    """The merges of a vocabulary that maps byte strings to ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.single = np.array([ranks.get(bytes([i]), -1) for i in range(256)], dtype=np.int64)
        pairs = {
            (ranks[token[:i]] << 32) + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.results = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or _NONE."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.results[at], _NONE)


def merge_one(word: bytes, table: MergeTable) -> list[int]:
    """Ids of one word, always merging the pair with the least rank, leftmost first."""
    parts = [word[i: i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((table.ranks.get(parts[i] + parts[i + 1], _NONE), i) for i in range(len(parts) - 1))
        if rank == _NONE:
            break
        parts[at: at + 2] = [parts[at] + parts[at + 1]]
    return [table.ranks[p] for p in parts]


def merge_words(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Ids of every word, as little-endian unsigned 32-bit integers."""
    if not words:
        return []
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes)
    token = table.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
    n = len(token)
    # A place after the last stands for "nothing there".
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    token = np.append(token, -1)
    after[n] = before[n] = n
    alive = np.ones(n + 1, dtype=bool)
    rank = np.full(n + 1, _NONE)
    rank[:n] = np.where(after[:n] < n, table.rank_of(token[:n], token[after[:n]]), _NONE)

    small = np.min_scalar_type(len(table.bytes_of))
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []
    odd: list[np.ndarray] = []

    def add(places: np.ndarray) -> None:
        own = rank[places]
        there = own < _NONE
        places, own = places[there], own[there]
        if len(places) > 1:
            order = np.argsort(own.astype(small), kind="stable")  # small numbers sort in linear time
            places, own = places[order], own[order]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            parts, values = np.split(places, cuts), own[np.concatenate([[0], cuts])].tolist()
        else:
            parts, values = [places], own.tolist()
        for value, part in zip(values, parts):
            if value in index:
                index[value].append(part)
            else:
                index[value] = [part]
                heapq.heappush(queue, value)

    add(np.arange(n))
    while queue:
        merge = heapq.heappop(queue)
        found = index.pop(merge)
        place = found[0] if len(found) == 1 else np.concatenate(found)
        place = place[rank[place] == merge]
        if not len(place):
            continue
        if len(place) > 1:
            place = np.sort(place)
            place = place[np.concatenate([[True], place[1:] != place[:-1]])]
        right = after[place]
        if len(place) > 1:
            chained = np.concatenate([[False], right[:-1] == place[1:]])
            if chained.any():  # of pairs that share a token, every second one is merged
                run = np.arange(len(place)) - np.maximum.accumulate(np.where(chained, 0, np.arange(len(place))))
                place = place[run % 2 == 0]
                right = after[place]
        token[place] = merge
        alive[right] = False
        rank[right] = _NONE
        beyond = after[right]
        after[place] = beyond
        before[beyond] = place
        before[n] = n
        left = before[place]
        left = left[left < n]
        touched = np.concatenate([place, left])
        beyond = after[touched]
        new = table.rank_of(token[touched], token[beyond])
        new[beyond == n] = _NONE
        rank[touched] = new
        if (new < merge).any():  # a merge of lower rank came up late: such words are done one by one
            odd.append(touched[new < merge])
        add(touched)

    kept = np.flatnonzero(alive[:n])
    ids = token[kept].astype("<u4").tobytes()
    cut = (np.searchsorted(kept, ends) * 4).tolist()
    out = [ids[a:b] for a, b in zip([0, *cut], cut)]
    for i in np.unique(np.searchsorted(ends, np.concatenate(odd), side="right")) if odd else ():
        out[i] = np.array(merge_one(words[i], table), dtype="<u4").tobytes()
    return out
