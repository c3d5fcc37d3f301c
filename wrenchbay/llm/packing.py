"""Packing tokenised documents into as few training sequences as possible.

1. Each text becomes token ids (whole text, then one end id); only documents
   longer than a sequence are cut into pieces.
2. Spark counts pieces by length.  The histogram has at most `size` rows at
   any size of corpus, so the plan is made on the driver from counts alone.
3. The plan is a configuration linear program: choose how often to use each
   mix of lengths that fits one sequence, so that every length is covered.
   Multiplicative weights price the lengths, a knapsack by dynamic programming
   finds the best mix for the prices, and the averaged solution is rounded
   down; the few pieces left over are placed by best fit.
4. Pieces are numbered within their length (two-level counts, so a common
   length is spread over many tasks) and take their place in the plan by that
   number.

Defined results: a null or empty text is one piece holding the end id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchbay.llm.vocabulary import WordMemory
from wrenchbay.session import checkpoint_root

SIZE = 4096
END_ID = 1
_SPLITS = 64  # parts that the pieces of one length are numbered in
_CACHE_WORDS = 800_000
_CONTROL = re.compile("[\x1c-\x1f]")
_TAIL = ".,!|$%&*#"
# Anything beyond U+017F, and the one letter up to there whose lower case depends on the place.
_NOT_LATIN = re.compile("[İ\u0180-\U0010ffff]")
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of whole texts, remembering each word's ids.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers

        self.whole = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])  # for Latin lower-case words there is nothing to do
        self.last = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        for token, i in self.whole.get_vocab().items():
            self.last[i] = token.endswith("</w>")
        self.memory = WordMemory(_CACHE_WORDS)

    def _learn(self, words: list[str]) -> None:
        """Add words to the memory: their letters and their closing marks are a unit each, and case does not count."""
        known = self.memory.known
        latin = [not _NOT_LATIN.search(w) for w in words]
        low = [w.lower() if simple else w for w, simple in zip(words, latin)]
        bodies = [w.rstrip(_TAIL) if simple else w for w, simple in zip(low, latin)]
        bodies = [b if b[-1:].isalnum() else w for b, w in zip(bodies, low)]
        tails = [w[len(b):] for b, w in zip(bodies, low)]
        known[""] = b""
        parts = [p for p in {*bodies, *tails} if p not in known]
        letters = [p for p in parts if p.isalpha() and not _NOT_LATIN.search(p)]
        groups = [letters[i: i + 1000] for i in range(0, len(letters), 1000)]
        for group, encoded in zip(groups, self.plain.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()  # a word's last token says that it ends there
            found = ids.tobytes()
            known.update(zip(group, [found[a:b] for a, b in zip([0, *ends], ends)]))
        others = [p for p in parts if p not in known]
        for part, encoded in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False)):
            known[part] = np.array(encoded.ids, dtype="<u4").tobytes()
        known.update(zip(words, [known[b] + known[t] for b, t in zip(bodies, tails)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for start in range(0, len(texts), 1000):
            part = texts[start: start + 1000]
            # Some control characters separate words for Python alone.
            words = [None if _CONTROL.search(t) else t.split() for t in part]
            self._learn(self.memory.missing(set().union(*(own for own in words if own))))
            known = self.memory.known
            for text, own in zip(part, words):
                if own is None:
                    out.append(np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes())
                else:
                    out.append(b"".join([known[w] for w in own]))
        return out


def _encoder(key: int, definition) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition.value)
    return _encoders[key]


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key = zlib.crc32(definition.encode())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                for k, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start: start + 4 * size]
                    rows.append((doc_id, k, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_mix(price: np.ndarray, lengths: np.ndarray, size: int, unit: int) -> dict[int, int]:
    """Knapsack by dynamic programming: indexes of the lengths whose summed price is highest in one sequence.

    Room is counted in steps of `unit` tokens, lengths rounded up; among lengths of equally many steps only the
    dearest matters.
    """
    steps = -(-lengths // unit)
    order = np.lexsort((-price, steps))
    first = order[np.concatenate([[True], np.diff(steps[order]) > 0])]
    weight, worth_each = steps[first], price[first]
    worth = np.zeros(size // unit + 1)
    took = np.full(len(worth), -1, dtype=np.int64)
    for c in range(1, len(worth)):
        fits = int(np.searchsorted(weight, c, side="right"))
        worth[c] = worth[c - 1]
        if fits:
            value = worth[c - weight[:fits]] + worth_each[:fits]
            k = int(value.argmax())
            if value[k] > worth[c]:
                worth[c], took[c] = value[k], k
    mix: dict[int, int] = {}
    c = len(worth) - 1
    while c > 0:
        if took[c] < 0:
            c -= 1
        else:
            k = int(first[took[c]])
            mix[k] = mix.get(k, 0) + 1
            c -= int(weight[took[c]])
    room = size - sum(int(lengths[k]) * n for k, n in mix.items())
    while room >= lengths[0]:  # rounding up can leave room for one more
        k = int(np.searchsorted(lengths, room, side="right")) - 1
        mix[k] = mix.get(k, 0) + 1
        room -= int(lengths[k])
    k = min(mix)  # and what is still free often fits a longer piece in place of the shortest
    longer = int(np.searchsorted(lengths, lengths[k] + room, side="right")) - 1
    if longer != k:
        mix[k] -= 1
        mix[longer] = mix.get(longer, 0) + 1
    return {k: n for k, n in mix.items() if n}


def plan_sequences(histogram: dict[int, int], size: int = SIZE, rounds: int = 1200) -> list[tuple[int, list[int]]]:
    """[(times, lengths)]: mixes of lengths, each fitting one sequence, that together use every piece exactly once."""
    left = {n: count for n, count in histogram.items() if count}
    plan: list[tuple[int, list[int]]] = []
    if size in left:
        plan.append((left.pop(size), [size]))
    if left:
        lengths = np.array(sorted(left), dtype=np.int64)
        need = np.array([left[int(n)] for n in lengths], dtype=np.float64)
        covered = np.zeros(len(lengths))
        uses: dict[tuple, float] = {}
        for _ in range(rounds):
            # A length's price falls with every time that it has been covered.
            price = lengths / size * np.exp(-2.0 * covered / need)
            mix = _best_mix(price, lengths, size, max(1, size // 256))
            at, amount = np.array(list(mix)), np.array(list(mix.values()), dtype=np.float64)
            often = float((need[at] / amount).min()) / 2
            chosen = tuple(sorted(mix.items()))
            uses[chosen] = uses.get(chosen, 0.0) + often
            covered[at] += amount * often
            if (covered >= need).all():
                break
        scale = max(1.0, float(np.median(covered / need)))
        for mix, often in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
            times = min([int(often / scale), *(left[int(lengths[k])] // n for k, n in mix)])
            if times > 0:
                plan.append((times, [int(lengths[k]) for k, n in mix for _ in range(n)]))
                for k, n in mix:
                    left[int(lengths[k])] -= n * times
    # What rounding leaves: longest first, each into the fullest sequence that still has room for it; equal sequences move together.
    room: dict[int, dict[tuple, int]] = {}
    free = np.zeros(size + 1, dtype=bool)
    for length in sorted((n for n, count in left.items() if count), reverse=True):
        count = left[length]
        while count:
            found = np.flatnonzero(free[length:])
            if len(found):
                space = int(found[0]) + length
                filled, times = room[space].popitem()
                if not room[space]:
                    free[space] = False
            else:
                space, filled, times = size, (), count
            fit = max(1, min(space // length, count // times)) if times <= count else 1
            used = min(times, count // fit)
            if used < times and filled:
                room[space][filled] = times - used
                free[space] = True
            count -= used * fit
            rest, mix = space - fit * length, (*filled, *[length] * fit)
            into = room.setdefault(rest, {})
            into[mix] = into.get(mix, 0) + used
            free[rest] = rest > 0
    plan += [(times, list(mix)) for group in room.values() for mix, times in group.items()]
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """By length: rows (first, sequence, offset), where piece number `first + i` goes to sequence `sequence + i`."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, mix in plan:
        offset = 0
        for length in mix:
            rows.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return {length: np.array(own, dtype=np.int64) for length, own in rows.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Every piece with the sequence that it is packed into and its offset there."""
    checkpoint_root(docs.sparkSession)
    pieces = cut_into_pieces(docs, tokenizer_file, size, end_id).checkpoint()
    # Pieces of one length are numbered in parts of about 100,000, each part after those before it.
    parts = F.lit(pieces.count() // 100_000 + 16)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), parts))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(own)).join(counts, ["length", "part"]).withColumn(
        "number", F.col("number") - 1 + F.col("before"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan_sequences(histogram, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        n, number = length.to_numpy(), number.to_numpy()
        sequence, offset = np.zeros(len(n), dtype=np.int64), np.zeros(len(n), dtype=np.int64)
        for one in np.unique(n):
            at = np.flatnonzero(n == one)
            rows = slots.value[int(one)]
            slot = rows[np.searchsorted(rows[:, 0], number[at], side="right") - 1]
            sequence[at], offset[at] = slot[:, 1] + number[at] - slot[:, 0], slot[:, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return numbered.withColumn("place", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
