"""Byte-level BPE: whole texts to token ids and back.

The split pattern never joins a letter or mark to what stands before a single
space, so a text is cut there into stretches.  The most common stretches of the
whole corpus are split by the pattern, and `merge_words` replays the merges over
all their words together; the ids are shared with every task.  Rarer stretches
go the same way in the task that meets them, and are remembered for a while.
The texts themselves are not shuffled, and the memory per worker is bounded.

Ids are stored as little-endian unsigned 32-bit integers in a binary column.
Defined results: a null or empty text has no ids; null ids decode to null.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Collection, Iterable
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.merges import MergeTable, merge_words
from wrenchbay.llm.vocabulary import encode_common_words

# A contraction, a run of letters, digits or marks with the space before it, or white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHE = 400_000
_TEXTS = 2000  # texts whose new words are merged together
_SPACE_THEN_SPACE = re.compile(r" \s")
_CUT = re.compile(r"(?<=\S)(?= \S)")
_encoders: dict[int | str, "TextEncoder"] = {}
_tokens: dict[int, Runs] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _stretches(text: str) -> tuple[str, list[str]]:
    """The text up to the first cut, and the later stretches without the space before them."""
    if _SPACE_THEN_SPACE.search(text):
        first, *rest = _CUT.split(text)
        return first, [s[1:] for s in rest]
    first, *rest = text.split(" ")
    return first, rest


def _later_stretches(text: str) -> list[str]:
    return _stretches(text)[1]


class Numbers(dict):
    """Numbers for keys, from 0 in the order in which they were first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class Runs:
    """Numbered short arrays that lie in one long array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, items: Collection[bytes], dtype: str) -> "Runs":
        sizes = np.fromiter(map(len, items), dtype=np.int64, count=len(items))
        return cls(np.frombuffer(b"".join(items), dtype=dtype), sizes // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.sizes)

    def __add__(self, other: "Runs") -> "Runs":
        return Runs(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))

    def take(self, numbers: np.ndarray) -> "Runs":
        """The runs with these numbers, in this order."""
        parts, step = [self.values[:0]], 1 << 17  # places take much more memory than what lies there
        for low in range(0, len(numbers), step):
            own = numbers[low: low + step]
            sizes = self.sizes[own]
            ends = np.cumsum(sizes)
            parts.append(self.values[np.repeat(self.starts[own] - ends + sizes, sizes) + np.arange(ends[-1])])
        return Runs(np.concatenate(parts), self.sizes[numbers])

    def joined(self, counts: np.ndarray) -> "Runs":
        """Runs that consist of so many of these each."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)])[np.cumsum(counts)]
        return Runs(self.values, np.diff(ends, prepend=0))

    def each(self) -> list[bytes]:
        data, wide = self.values.tobytes(), self.values.itemsize
        return [data[a:b] for a, b in zip((self.starts * wide).tolist(), ((self.starts + self.sizes) * wide).tolist())]


class TextEncoder:
    """Encodes texts, remembering the ids of about `_CACHE` stretches, at first those in `common`."""

    def __init__(self, ranks: dict[bytes, int], common: dict[str, bytes] | None = None):
        import regex

        self.table = MergeTable(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        common = common or {}
        self.numbers = Numbers(zip(common, range(len(common))))  # stretches by what follows the space before them
        self.known = Runs.of(common.values(), "<u4")

    def ids_of(self, stretches: Iterable[str]) -> Runs:
        """Ids of stretches that have not been met before."""
        ranks = self.table.ranks
        numbers, pieces, counts = Numbers(), [], []
        for stretch in stretches:
            own = self.split(stretch)
            counts.append(len(own))
            pieces += map(numbers.__getitem__, own)
        words = [w.encode("utf-8", "surrogatepass") for w in numbers]
        whole = {i: ranks[w].to_bytes(4, "little") for i, w in enumerate(words) if w in ranks}  # a word that is a token is not merged
        ids = merge_words([b"" if i in whole else w for i, w in enumerate(words)], self.table)
        for i, own in whole.items():
            ids[i] = own
        return Runs.of(ids, "<u4").take(np.array(pieces, dtype=np.int64)).joined(np.array(counts, dtype=np.int64))

    def _forget(self) -> None:
        """Keep the shorter half of the stretches: common ones are short."""
        words = list(self.numbers)
        kept = sorted(range(len(words)), key=lambda i: len(words[i]))[: _CACHE // 2]
        self.numbers = Numbers(zip([words[i] for i in kept], range(len(kept))))
        self.known = self.known.take(np.array(kept, dtype=np.int64))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text."""
        out = []
        for start in range(0, len(texts), _TEXTS):
            if len(self.numbers) > _CACHE:
                self._forget()
            number, heads, later = self.numbers.__getitem__, [], []
            for text in texts[start: start + _TEXTS]:
                head, rest = _stretches(text)
                heads.append(head)
                later.append(np.fromiter(map(number, rest), dtype=np.int32, count=len(rest)))
            new, total = islice(self.numbers, len(self.known), None), len(self.numbers)
            known = self.known + self.ids_of(chain((" " + s for s in new), heads))
            order = np.concatenate([part for i, rest in enumerate(later) for part in ([total + i], rest)])
            out += known.take(order).joined(np.array([1 + len(rest) for rest in later])).each()
            self.known = Runs(known.values[: known.starts[total]], known.sizes[:total])
        return out


def _encoder(key: int | str, ranks, common=None) -> TextEncoder:
    if key not in _encoders:
        _encoders.clear()  # a worker that is used again keeps the words of one corpus
        _encoders[key] = TextEncoder(ranks.value, common.value if common else None)
    return _encoders[key]


def _shared(docs: DataFrame, rank_file: str):
    ranks = read_ranks(rank_file)
    return zlib.crc32(repr(sorted(ranks.items())[:1000]).encode()) + len(ranks), docs.sparkSession.sparkContext.broadcast(ranks)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """`docs` with the token ids of `text` in the binary column `into`."""
    key, ranks = _shared(docs, rank_file)

    def learn(stretches: list[str]) -> list[bytes]:
        return _encoder(key, ranks).ids_of(" " + s for s in stretches).each()

    words = encode_common_words(docs, text, _later_stretches, learn)
    common = docs.sparkSession.sparkContext.broadcast(words)
    own_key = uuid.uuid4().hex

    @F.pandas_udf("binary")
    def encode(texts):
        import pandas as pd

        return pd.Series(_encoder(own_key, ranks, common).encode(["" if t is None else t for t in texts]), dtype=object)

    return docs.withColumn(into, encode(F.col(text)))


def _token_bytes(key: int, ranks) -> Runs:
    if key not in _tokens:
        tokens = [b""] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        _tokens[key] = Runs.of(tokens, "u1")
    return _tokens[key]


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """`docs` with the bytes that the token ids in the binary column `ids` stand for."""
    key, ranks = _shared(docs, rank_file)

    @F.pandas_udf("binary")
    def decode(values):
        import pandas as pd

        tokens = _token_bytes(key, ranks)
        return pd.Series([None if v is None else tokens.take(np.frombuffer(v, dtype="<u4")).values.tobytes() for v in values], dtype=object)

    return docs.withColumn(into, decode(F.col(ids)))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), rank_file).drop("text")
    return decode_ids(encoded, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
