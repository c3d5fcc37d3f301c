"""Words that encoders remember, as texts repeat them.

`WordMemory` holds words that a task has met.  `encode_common_words` counts
the words of the whole corpus and encodes the most common ones once, to be shared
with every task.  Which words are remembered changes the time taken, never the ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED_WORDS = 200_000
# Words that a task counts before it hands on those met more than once.
_COUNTED = 300_000


class WordMemory:
    """What words stand for.  When there are more than `size`, the longer half is forgotten: common words are short."""

    def __init__(self, size: int, common: dict[str, bytes] | None = None):
        self.size = size
        self.known = dict(common or {})

    def missing(self, words: set[str]) -> list[str]:
        """The words still to be added to `known`, which then holds all of `words`."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.size:
            self.known = {w: self.known[w] for w in sorted(self.known, key=len)[: self.size // 2]}
            new = words.difference(self.known)
        return list(new)


def encode_common_words(
    docs: DataFrame, text: str, words_of: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
    limit: int = SHARED_WORDS,
) -> dict[str, bytes]:
    """The `limit` most common words of all texts and what `encode` makes of them."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            often = [(w, n) for w, n in counts.items() if n > 1]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    counts.update(words_of(value))
                if len(counts) > _COUNTED:
                    yield flush()
        yield flush()

    def learn(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encode(batch.column(0).to_pylist()), pa.binary())], names=["word", "ids"])

    common = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = common.orderBy(F.desc("n"), "word").limit(limit).select("word")
    found = common.repartition(16, "word").mapInArrow(learn, "word string, ids binary").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist()))
