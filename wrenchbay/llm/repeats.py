"""Removing passages that repeat across documents, byte by byte, with run-length indexes.

A byte goes when it lies in a string of `LENGTH` bytes that also starts in a
document with a smaller id.

1. Every string of that length ("window") is named after the 8-byte gram in it
   with the least hash.  Equal windows have equal names, and neighbours mostly
   share one, so a text falls into segments of some twenty windows.  Segments are
   sent to the part that their name belongs to, packed and compressed.  Of equal
   segments in one task only those of the least document carry their text.
2. A part sorts its windows and builds their Burrows-Wheeler transform: the bytes
   that stand before the windows, in the windows' order.  Only runs of equal bytes
   are kept, each with a sample at its end that names the first document there.
   Copies share their left context, so repetitive texts give few runs.
3. Every segment is then streamed against the index: from each window, how far
   does a match with an earlier document go on.  Long matches return to their document.

Names found in very many documents would make a part too large for one task.
They are looked for in a part of the documents; windows with such a name are
named after a longer gram instead, and after their own content if that is common
too.  This only spreads the work: every window is compared with all others.

Defined results: a null text is empty.  Nothing is removed from rows that only
repeat each other's id.  A document without an id counts as the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
_GRAMS = (8, 24)  # lengths of the grams that name a window: the usual one, and the one for common names
_LAST_ID = np.iinfo(np.int64).max
_A, _B, _C = (np.uint64(v) for v in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_CODEC = "zstd"


@dataclass(frozen=True)
class Sizes:
    """How the work is spread; results are the same whatever these are."""

    pack: int = 8 << 20  # bytes of text that a task sends off together
    slice: int = 1 << 20  # bytes of text whose windows are named together
    part: int = 16 << 20  # bytes of segments meant for one part
    sampled: int = 64  # one in so many documents is searched for common names
    common: int = 300  # sampled documents that hold a common name
    names: int = 1_000_000  # at most so many names are common


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number each; `data` has at least eight bytes."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= _C
    return h ^ (h >> np.uint64(29))


def _least(h: np.ndarray, span: int) -> np.ndarray:
    """The least of every `span` neighbours."""
    size = 1
    while 2 * size <= span:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[: len(h) - (span - size)], h[span - size:]) if size < span else h


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    words = _words(data)
    h = words * _A
    for at in range(8, gram, 8):
        h = h[: len(words) - at] * _B + words[at:]
    return _mix(h)


def _window_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the whole window from each place in `at`, which ascends."""
    h = np.empty(len(at), dtype=np.uint64)
    step = 1 << 17
    cuts = np.searchsorted(at, np.arange(0, len(data) + step, step))
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if a == b:
            continue
        low, span = i * step, 8
        own = _words(data[low: low + step + length - 1]) * _A
        while span < length:  # two neighbouring or overlapping stretches make a longer one
            apart = min(span, length - span)
            own = own[:-apart] * _B + (own[apart:] ^ (own[apart:] >> np.uint64(31))) * _C
            span += apart
        h[a:b] = _mix(own[at[a:b] - low])
    return h


def _offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _held(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def window_names(data: np.ndarray, common: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(name of every window, hashes of all 8-byte grams); `common` holds the names to avoid, by gram length."""
    grams = _gram_hashes(data, _GRAMS[0])
    names = _least(grams, length - _GRAMS[0] + 1)
    at = np.flatnonzero(_held(names, common[0]))
    if len(at):
        longer = _least(_gram_hashes(data, _GRAMS[1]), length - _GRAMS[1] + 1)[at]
        again = _held(longer, common[1])
        longer[again] = _window_hashes(data, at[again], length)
        names[at] = longer
    return names, grams


def _segments(texts: list[bytes], common: list[np.ndarray], length: int, step: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All texts in one array, and per segment its name, a fingerprint, its text, its place there and in the array, and its windows."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
    found = []
    for low in range(0, int(ends[-1]) - length + 1, step):
        own = data[low: low + step + length - 1]
        own = own[: int(ends[-1]) - low]
        names, grams = window_names(own, common, length)
        breaks = np.flatnonzero(names[1:] != names[:-1]) + 1
        # Windows must not reach into the next text: those that would are segments of their own, left out below.
        edges = np.concatenate([ends, ends - length + 1, ends - sizes]) - low
        begins = np.zeros(len(names), dtype=bool)
        begins[0] = begins[breaks] = begins[edges[(edges > 0) & (edges < len(names))]] = True
        starts = np.flatnonzero(begins)
        windows = np.diff(np.append(starts, len(names)))
        text = np.searchsorted(ends, starts + low, side="right")
        inside = starts + low + windows - 1 + length <= ends[text]
        starts, windows, text = starts[inside], windows[inside], text[inside]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
        prints = (sums[starts + windows + length - _GRAMS[0]] - sums[starts]) * _A ^ grams[starts] * _B ^ windows.astype(np.uint64)
        found.append((names[starts], prints, text, starts + low - (ends - sizes)[text], starts + low, windows))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 6
    return data, dict(zip(("name", "print", "text", "start", "at", "windows"), columns))


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at `starts`, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _small_batches(batches, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that not all of their texts are copied at once."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def _send(parts: int, common, length: int, sizes: Sizes):
    """Documents (id, mark, text) to packed segments (part, segments, size, packed)."""
    def pack(ids: list[int], marks: list[int], texts: list[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
        codec = pa.Codec(_CODEC, 3)
        data, seg = _segments(texts, common.value, length, sizes.slice)
        if not len(seg["name"]):
            return
        ids_of, marks_of = np.array(ids, dtype=np.int64)[seg["text"]], np.array(marks, dtype=np.int64)[seg["text"]]
        order = np.lexsort((ids_of, seg["print"]))
        new = np.r_[True, seg["print"][order][1:] != seg["print"][order][:-1]]
        least = ids_of[order][new][np.cumsum(new) - 1]
        known = np.empty(len(order), dtype=bool)
        known[order] = ids_of[order] > least
        part = (seg["name"] >> np.uint64(16)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1], True])
        numbers = np.stack([ids_of, marks_of, seg["start"], np.where(known, -seg["windows"], seg["windows"])])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = order[a:b]
            sent = own[~known[own]]
            text = data[_ragged(seg["at"][sent], seg["windows"][sent] + length - 1)]
            # Equal bytes of the numbers side by side pack better.
            packed = np.ascontiguousarray(numbers[:, own]).view(np.uint8).reshape(4, b - a, 8).transpose(0, 2, 1).tobytes() + text.tobytes()
            yield int(part[own[0]]), b - a, len(packed), codec.compress(packed, asbytes=True)

    def send(batches) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("segments", pa.int32()), ("size", pa.int64()), ("packed", pa.binary())])
        held: tuple[list, list, list] = ([], [], [])
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            rows, weight = [], 0
            for row in pack(*held):
                rows.append(row)
                weight += len(row[3])
                if weight > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, weight = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            for own in held:
                own.clear()

        for batch in _small_batches(batches):
            for doc_id, mark, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if len(text) >= length:
                    for own, value in zip(held, (doc_id, mark, text)):
                        own.append(value)
                    size += len(text)
                    if size >= sizes.pack:
                        yield from flush()
                        size = 0
        if size:
            yield from flush()

    return send


def _sorted_by(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The order of rows by two columns of whole numbers from 0 up."""
    place, inner = len(major).bit_length(), int(minor.max()).bit_length()
    if place + inner + int(major.max()).bit_length() > 63:
        return np.lexsort((minor, major))
    # Both and the row's number fit one value, and plain values sort much faster.
    return np.sort((major << (inner + place)) | (minor << place) | np.arange(len(major))) & ((1 << place) - 1)


def _in_order(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(order of the rows by their columns, whether each row in that order differs from the one before)."""
    order = np.argsort(columns[0])
    new = np.r_[True, columns[0][order][1:] != columns[0][order][:-1]]
    for column in columns[1:]:
        tied = np.flatnonzero(~new | np.r_[~new[1:], False])  # only rows that are equal so far are sorted on
        if not len(tied):
            break
        rows, group = order[tied], np.cumsum(new)[tied]
        order[tied] = rows = rows[np.lexsort((column[rows], group))]
        new[tied] |= np.r_[True, column[rows][1:] != column[rows][:-1]]
    return order, new


def earlier_matches(text: np.ndarray, at: np.ndarray, owner: np.ndarray, before: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For windows at the places `at` of `text`, whether an owner with a smaller number has the same window.

    Owners are numbered from 0.  `before` holds the byte in front of each window, or 0 where there is none.
    """
    matched = np.zeros(len(at), dtype=bool)
    h = _window_hashes(text, at, length)
    # Only windows whose hash stands twice go into the index.  The upper bits, with the window's number in the
    # lower ones, find nearly all of the others in a plain sort.
    low = np.uint64((1 << max(1, len(at).bit_length())) - 1)
    keys = h & ~low  # changed in place, as these arrays are the largest ones of a task
    keys |= np.arange(len(at), dtype=np.uint64)
    keys.sort()
    same = (keys[1:] ^ keys[:-1]) <= low
    own = np.sort((keys[np.r_[same, False] | np.r_[False, same]] & low).astype(np.int64))
    del keys, same
    own = own[np.argsort(h[own], kind="stable")]
    if not len(own):
        return matched
    heads = np.flatnonzero(np.r_[True, h[own][1:] != h[own][:-1]])
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(own))))
    words, offsets = _words(text), _offsets(length)
    columns = [words[at[own] + o].byteswap() for o in offsets]
    if any((c != c[heads][group]).any() for c in columns):
        heads = group = np.arange(len(own))  # different windows share a hash: sort all by their bytes
    order, new = _in_order([c[heads] for c in columns])
    rank = np.empty(len(heads), dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    string = rank[group]

    # The transform: the bytes before the windows, in the order of the windows, earlier owners first.
    order = _sorted_by(string, owner[own].astype(np.int64))
    own, string = own[order], string[order]
    ends = np.flatnonzero(np.r_[True, (before[own][1:] != before[own][:-1]) | (string[1:] != string[:-1])])
    run_string, sample = string[ends], owner[own[ends]]  # a run's sample is the first owner in it
    first = np.flatnonzero(np.r_[True, run_string[1:] != run_string[:-1]])
    earliest = sample[first]  # by string, as strings are numbered from 0
    matched[own] = owner[own] > earliest[string]
    return matched


def _find(length: int):
    """Packed segments of one part to (id, mark, start, size): stretches of text that repeat an earlier document."""
    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        codec, numbers, texts = pa.Codec(_CODEC), [], []
        for n, size, packed in zip(*(table[c].to_pylist() for c in ("segments", "size", "packed"))):
            raw = codec.decompress(packed, decompressed_size=size, asbytes=True)
            numbers.append(np.frombuffer(raw[: 32 * n], dtype=np.uint8).reshape(4, 8, n).transpose(0, 2, 1).copy().view("<i8")[:, :, 0])
            texts.append(raw[32 * n:])
        ids, marks, start, windows = np.concatenate(numbers, axis=1)
        text = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
        del texts, table
        known, sent = windows < 0, np.flatnonzero(windows > 0)
        sizes = windows[sent]
        base = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        at = _ragged(base, sizes)
        before = text[at - 1].copy()
        heads = np.cumsum(sizes) - sizes
        before[heads] = 0
        segment = np.repeat(sent.astype(np.int32), sizes)
        owner = np.unique(ids, return_inverse=True)[1].astype(np.int32)
        matched = earlier_matches(text, at, owner[segment], before, length)
        # A match goes on from window to window of a segment; only its first window and its length are returned.
        begins, goes_on = matched.copy(), np.r_[False, matched[:-1]]
        goes_on[heads] = False
        begins &= ~goes_on
        first = np.flatnonzero(begins)
        count = np.add.reduceat(matched, first, dtype=np.int64) if len(first) else np.zeros(0, dtype=np.int64)
        own = np.concatenate([segment[first], np.flatnonzero(known)])
        offset = np.concatenate([first - heads[np.searchsorted(heads, first, side="right") - 1], np.zeros(known.sum(), dtype=np.int64)])
        return pa.table({
            "id": ids[own], "mark": marks[own], "start": start[own] + offset,
            "size": np.concatenate([count, -windows[known]]) + length - 1})

    return find


def _common_names(rows: DataFrame, length: int, sizes: Sizes) -> list[np.ndarray]:
    """By gram length, the sorted names that stand in very many documents."""
    def name(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if len(text) < length:
                    continue
                data = np.frombuffer(text, dtype=np.uint8)
                for level, gram in enumerate(_GRAMS):
                    names = set()
                    for low in range(0, len(data) - length + 1, sizes.slice):
                        names.update(np.unique(_least(_gram_hashes(data[low: low + sizes.slice + length], gram), length - gram + 1)).view(np.int64).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(names), level, dtype=np.int32)), pa.array(list(names), pa.int64())], names=["level", "name"])

    sampled = rows.filter(F.pmod(F.xxhash64("id"), F.lit(sizes.sampled)) == 0)
    counted = sampled.select("text").mapInArrow(name, "level int, name long").groupBy("level", "name").count().filter(F.col("count") >= sizes.common)
    # The most common ones, as many as can be shared with every task.
    found = counted.orderBy(F.desc("count"), "level", "name").limit(sizes.names).toArrow()
    level, names = found["level"].to_numpy(), found["name"].to_numpy().view(np.uint64)
    return [np.sort(names[level == i]) for i in range(len(_GRAMS))]


def _pack_texts(batches) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(_CODEC, 3)
    for batch in _small_batches(batches):
        texts = batch.column(2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(map(len, texts), pa.int64()),
             pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], names=["id", "mark", "size", "packed"])


def find_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", sizes: Sizes = Sizes()) -> DataFrame:
    """(id, mark, size, packed, spans): every row with its text, and the (start, size) of what an earlier document holds too.

    The text is `size` bytes packed with `_CODEC`.  Spans may overlap; `length` is at least 32 bytes.
    """
    repeated_ids = docs.groupBy(key).count().filter(F.col("count") > 1).limit(1).count() > 0
    rows = docs.select(
        F.coalesce(F.col(key), F.lit(int(_LAST_ID))).alias("id"),
        # Tells apart rows that share an id.
        (F.xxhash64(text) if repeated_ids else F.lit(0).cast("long")).alias("mark"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    common = docs.sparkSession.sparkContext.broadcast(_common_names(rows, length, sizes))
    spans = rows.mapInArrow(_send(total * 3 // sizes.part + 1, common, length, sizes), "part long, segments int, size long, packed binary").groupBy(
        "part").applyInArrow(_find(length), "id long, mark long, start long, size long")
    per_row = spans.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return rows.mapInArrow(_pack_texts, "id long, mark long, size long, packed binary").join(per_row, ["id", "mark"], "left")


def drop_repeats(docs: DataFrame, length: int = LENGTH, sizes: Sizes = Sizes()) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): what is left of every text, as bytes, and what went."""
    found = find_repeats(docs, length, sizes=sizes)

    def cut(batches) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(_CODEC)
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for size, packed, own in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist(), batch.column("spans")):
                text = codec.decompress(packed, decompressed_size=size, asbytes=True)
                runs = 0
                left = text
                if own.is_valid:
                    start, long = (own.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + long)[order])
                    first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
                    last = np.append(first[1:], len(start)) - 1
                    runs = len(first)
                    places = [0, *np.stack([start[first], end[last]], axis=1).ravel().tolist(), len(text)]
                    left = b"".join([text[a:b] for a, b in zip(places[::2], places[1::2])])
                kept.append(left)
                sizes.append(len(text))
                removed.append(len(text) - len(left))
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    out = found.select("id", "size", "packed", "spans").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(int(_LAST_ID))))


def repeat_figures(docs: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document."""
    return drop_repeats(docs, sizes=sizes).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
