"""Product codes for embeddings: each part of a vector as the index of a codebook entry.

Vectors are cut into equal parts, and every part position has a codebook of
its own, refined by a few rounds of assigning parts and averaging.  A task puts
the distinct parts of a stretch of vectors into a trie by their components, with
the number of vectors that hold each.  The trie is walked depth first: the
distances from all entries, summed over the components so far, are shared by
all parts below a node, and a leaf takes the nearest entry and adds its weight
to that entry's sums.  Small branches are walked as a whole, level by level.
Tasks return sums per entry, never parts, so a round reads the vectors once and
shuffles a few thousand rows per task.

All arithmetic is on whole steps of 1/256 and therefore exact: results do not
depend on how the table is partitioned.

Defined results: vectors that are null or hold a null or non-finite component
are left out.  Vectors of each length have codebooks of their own; one whose
length is no multiple of the number of parts is extended with zeros.  Rows that
repeat an id are coded each.  Components beyond 65,536 count as that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.steps import by_width, usable_vectors, whole_steps
from wrenchbay.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 16, 64, 2
_STRETCH = 65_536  # vectors in one trie
_BRANCH = 4_096  # leaves up to which a branch is walked level by level


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for distinct parts in lexicographic order; ties go to the lower entry."""
    n, depth_of_leaves = leaves.shape
    entry, distance = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    # fresh[i, d]: part i differs from the one before it in one of its first d + 1 components, so a node starts there.
    fresh = np.ones((n, depth_of_leaves), dtype=bool)
    fresh[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
    waiting = [(0, n, 0, np.zeros(len(book), dtype=np.int64))]
    while waiting:
        low, high, depth, shared = waiting.pop()
        if depth < depth_of_leaves and high - low > _BRANCH:
            starts = low + np.flatnonzero(fresh[low:high, depth])
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), high]):
                waiting.append((a, b, depth + 1, shared + (leaves[a, depth] - book[:, depth]) ** 2))
            continue
        sums, node = shared[None, :], np.zeros(high - low, dtype=np.int64)
        for d in range(depth, depth_of_leaves):
            begins = fresh[low:high, d].copy()
            begins[0] = True
            at = np.flatnonzero(begins)
            sums = sums[node[at]] + (leaves[low + at, d, None] - book[None, :, d]) ** 2
            node = np.cumsum(begins) - 1
        best = sums.argmin(axis=1)
        entry[low:high], distance[low:high] = best[node], sums[np.arange(len(sums)), best][node]
    return entry, distance


def _trie(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct parts in order, the distinct part of each row, how many rows hold each)."""
    order = np.lexsort(part.T[::-1]) if part.shape[1] else np.arange(len(part))
    rows = part[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    leaf = np.empty(len(rows), dtype=np.int64)
    leaf[order] = np.cumsum(first) - 1
    return rows[first], leaf, np.bincount(leaf, minlength=int(first.sum()))


def _padded(x: np.ndarray, parts: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))


def _stretches(batches, vector: str) -> Iterator[tuple[pa.Table, int]]:
    """Batches joined to tables of one length of vector with up to `_STRETCH` rows."""
    held: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        for width, rows in by_width(batch.column(vector)):
            own = held.setdefault(width, [])
            own.append(batch.take(pa.array(rows)))
            if sum(map(len, own)) >= _STRETCH:
                yield pa.Table.from_batches(held.pop(width)).combine_chunks(), width
    for width, own in held.items():
        yield pa.Table.from_batches(own).combine_chunks(), width


def fit_codebooks(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  key: str = "vec_id", vector: str = "embedding") -> dict[int, np.ndarray]:
    """By length of vector, a codebook entry per row with the parts side by side, in steps.

    The codebooks start as the parts of the vectors with the smallest ids.
    """
    rows = usable_vectors(embeddings, vector).select(F.col(key).alias("key"), F.col(vector).alias("x"))
    books = {}
    for (width,) in rows.select(F.size("x")).distinct().collect():
        first = rows.filter(F.size("x") == width).orderBy(F.col("key").asc_nulls_last(), "x").limit(entries).select("x").toArrow()
        books[width] = _padded(whole_steps(first["x"].combine_chunks(), width), parts)

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        sums = {w: np.zeros((len(b), b.shape[1]), dtype=np.int64) for w, b in books.items()}
        counts = {w: np.zeros((len(b), parts), dtype=np.int64) for w, b in books.items()}
        for table, width in _stretches(batches, "x"):
            x, book = _padded(whole_steps(table["x"].chunk(0), width), parts), books[width]
            each = x.shape[1] // parts
            for p in range(parts):
                own = slice(p * each, (p + 1) * each)
                leaves, _, weight = _trie(x[:, own])
                entry, _ = nearest_entries(leaves, book[:, own])
                np.add.at(counts[width][:, p], entry, weight)
                np.add.at(sums[width][:, own], entry, leaves * weight[:, None])
        for width, own in sums.items():
            entry, place = np.nonzero(np.repeat(counts[width], own.shape[1] // parts, axis=1))
            yield pa.RecordBatch.from_pydict({
                "width": np.full(len(entry), width, dtype=np.int32), "entry": entry.astype(np.int32), "place": place.astype(np.int32),
                "total": own[entry, place], "n": counts[width][entry, place // max(1, own.shape[1] // parts)]})

    for _ in range(rounds):
        found = rows.select("x").mapInArrow(add_up, "width int, entry int, place int, total long, n long").groupBy(
            "width", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        # At most entries x components rows for each length of vector.
        refined = {w: b.copy() for w, b in books.items()}
        for width, entry, place, total, n in zip(*(c.to_pylist() for c in found.columns)):
            refined[width][entry, place] = total // n
        books.update(refined)
    return books


def encode_vectors(embeddings: DataFrame, books: dict[int, np.ndarray], parts: int = PARTS, keep: tuple[str, ...] = ("vec_id",),
                   vector: str = "embedding") -> DataFrame:
    """The columns `keep` with `width`, `code` (one entry number per part) and `error` (squared distance, in steps)."""
    rows = usable_vectors(embeddings, vector).select(*keep, F.col(vector).alias("_vector"))

    def encode(batches) -> Iterator[pa.RecordBatch]:
        for table, width in _stretches(batches, "_vector"):
            x, book = _padded(whole_steps(table["_vector"].chunk(0), width), parts), books[width]
            each, error, code = x.shape[1] // parts, np.zeros(len(x), dtype=np.int64), np.zeros((len(x), parts), dtype=np.int32)
            for p in range(parts):
                own = slice(p * each, (p + 1) * each)
                leaves, leaf, _ = _trie(x[:, own])
                entry, distance = nearest_entries(leaves, book[:, own])
                code[:, p] = entry[leaf]
                error += distance[leaf]
            codes = pa.ListArray.from_arrays(np.arange(0, code.size + 1, parts, dtype=np.int32), code.ravel())
            yield from pa.table([*(table[c] for c in keep), pa.array(np.full(len(x), width, dtype=np.int32)), codes, pa.array(error)],
                                names=[*keep, "width", "code", "error"]).to_batches()

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{kept}, width int, code array<int>, error long")


def decode_vectors(codes: DataFrame, books: dict[int, np.ndarray], parts: int = PARTS) -> DataFrame:
    """`codes` with the vector that each code stands for in the column `decoded`."""

    @F.pandas_udf("array<double>")
    def decode(width, code):
        import pandas as pd

        out = []
        for w, c in zip(width, code):
            each = books[w].shape[1] // parts
            out.append((books[w][np.repeat(c, each), np.arange(each * parts)][:w] / 256).tolist())
        return pd.Series(out, dtype=object)

    return codes.withColumn("decoded", decode("width", "code"))


def codebook_digest(book: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    cut = book.reshape(len(book), parts, -1).transpose(1, 0, 2)
    return hashlib.sha256(",".join(map(str, cut.ravel().tolist())).encode()).hexdigest()


def vector_code_figures(embeddings: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256): codes as text, and errors also summed per label."""
    checkpoint_root(embeddings.sparkSession)
    books = fit_codebooks(embeddings)
    coded = encode_vectors(embeddings, books, keep=("vec_id", "label")).checkpoint()
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.create_map(*[F.lit(v) for w, b in books.items() for v in (w, codebook_digest(b))]) if books else F.lit(None)
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"), "error", "label_error",
        (F.element_at(digest, F.col("width")) if books else F.lit(None).cast("string")).alias("codebooks_sha256"))
