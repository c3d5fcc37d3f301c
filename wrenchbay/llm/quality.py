"""Quality rules: a line labeller decides how much of a text is content.

Every line is labelled content or boilerplate by a linear-chain conditional
random field with two states: emission scores come from the line's make-up
(shares of capitals, digits, symbols, bars and exclamation marks, length),
transition scores from the labels of neighbouring lines, and Viterbi decoding
picks the best sequence.  A text is kept when at least half of its words are
in content lines and the plain rules hold (20 words or more, at most 30
percent of the words in repeated 8-word windows).

The field is trained on texts with a quality label.  Line labels start as
the text's own; a logistic model then clears lines of bad texts that read
like those of good texts, and the field is fitted to the cleared sequences.

Defined results: a null or empty text has no words and is not kept.  Without
labels of both kinds, only the plain rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.texts import SPACES, code_points, pieces_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
_CLASSES = 8  # lower case and other letters, capitals, digits, marks, bars, exclamation, white space, the rest
FEATURES = 8
SPAN = 16  # lines in a training sequence
_CHUNK = 500_000


def _class_table() -> np.ndarray:
    table = np.full(0x250, 7, dtype=np.uint8)
    for i in range(0x250):
        c = chr(i)
        table[i] = (6 if c in SPACES else 3 if c in "#*$%&" else 4 if c in "|<>" else 5 if c == "!"
                    else 2 if c.isdigit() else 1 if c.isupper() else 0 if c.isalpha() else 7)
    return table


_TABLE = _class_table()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, words, lines): a row for every line, its words, and lines per text."""
    rows, words, lines = [], [], []
    for i, j in pieces_of(texts, _CHUNK):
        codes = code_points("\n".join(texts[i:j]) + "\n")
        kind = _TABLE[np.minimum(codes, len(_TABLE) - 1)]
        kind = np.where(codes >= len(_TABLE), np.uint8(0), kind)
        line = np.zeros(len(codes), dtype=np.int64)
        np.cumsum((codes == 10)[:-1], out=line[1:])
        n = int(line[-1]) + 1
        counts = np.bincount(line * _CLASSES + kind, minlength=n * _CLASSES).reshape(n, _CLASSES).astype(np.float64)
        starts = np.concatenate([[True], kind[:-1] == 6]) & (kind != 6)
        own = np.bincount(line[starts], minlength=n)
        shown = np.maximum(counts[:, :6].sum(axis=1) + counts[:, 7], 1)
        rows.append(np.column_stack([
            np.ones(n), counts[:, 1] / shown, counts[:, 2] / shown, counts[:, 3] / shown, counts[:, 4] / shown,
            counts[:, 5] / shown, counts[:, 7] / shown, np.minimum(own, 20) / 20,
        ]))
        words.append(own)
        lines.append(np.array([t.count("\n") + 1 for t in texts[i:j]]))
    if not rows:
        return np.zeros((0, FEATURES)), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate(words), np.concatenate(lines)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_line_field(x: np.ndarray, lines: np.ndarray, bad_text: np.ndarray, steps: int = 60) -> dict | None:
    """Train the field; `bad_text` has a flag per text, `lines` the number of its lines in `x`."""
    if not len(lines) or bad_text.all() or not bad_text.any():
        return None
    y = np.repeat(bad_text, lines).astype(float)
    # Each kind of line weighs the same in total.
    first = _logistic(x, y, np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y))
    label = ((y > 0) & (x @ first > 0)).astype(int)

    # Sequences of at most SPAN lines, padded to one block: the field's gradient is one pass over its columns.
    owner = np.repeat(np.arange(len(lines)), lines)
    place = np.arange(len(x)) - np.repeat(np.cumsum(lines) - lines, lines)
    _, row = np.unique(owner * (1 << 32) + place // SPAN, return_inverse=True)
    column, n = place % SPAN, int(row.max()) + 1
    there = np.zeros((n, SPAN), dtype=bool)
    there[row, column] = True
    features, truth = np.zeros((n, SPAN, x.shape[1])), np.zeros((n, SPAN), dtype=int)
    features[row, column], truth[row, column] = x, label
    weights, move = first.copy(), np.zeros((2, 2))
    average = [np.zeros_like(weights), np.zeros_like(move)]
    square = [np.zeros_like(weights), np.zeros_like(move)]
    pairs = there[:, 1:] & there[:, :-1]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        emit = np.zeros((n, SPAN, 2))
        emit[:, :, 1] = features @ weights
        forward, backward = emit.copy(), np.zeros_like(emit)
        for t in range(1, SPAN):
            came = _log_sum(forward[:, t - 1, :, None] + move, 1) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], came, forward[:, t - 1])
        for t in range(SPAN - 2, -1, -1):
            goes = _log_sum(move + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], goes, 0)
        norm = _log_sum(forward[:, -1], 1)
        state = np.exp(forward + backward - norm[:, None, None])[:, :, 1]
        both = forward[:, :-1, :, None] + move + (emit + backward)[:, 1:, None, :] - norm[:, None, None, None]
        expected = np.exp(np.where(pairs[:, :, None, None], both, -np.inf)).sum(axis=(0, 1))
        slope = [np.einsum("ntf,nt->f", features, (truth - state) * there) / len(x) - 1e-4 * weights,
                 (seen - expected) / len(x) - 1e-3 * move]
        for k, (value, g) in enumerate(zip((weights, move), slope)):
            average[k] = 0.9 * average[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            value += 0.1 * (average[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return {"weights": weights, "move": move}


def label_lines(x: np.ndarray, lines: np.ndarray, field: dict) -> np.ndarray:
    """Viterbi decoding: True for every line labelled boilerplate."""
    emit = np.column_stack([np.zeros(len(x)), x @ field["weights"]])
    move = field["move"]
    order = np.argsort(-lines, kind="stable")  # texts with many lines first: those still running form a prefix
    start, size = (np.cumsum(lines) - lines)[order], lines[order]
    back = np.zeros((len(x), 2), dtype=np.int8)
    best = emit[start]
    for t in range(1, int(size.max(initial=0))):
        on = int(np.searchsorted(-size, -t, side="left"))
        reach = best[:on, :, None] + move
        back[start[:on] + t] = reach.argmax(axis=1)
        best[:on] = reach.max(axis=1) + emit[start[:on] + t]
    label = np.zeros(len(x), dtype=np.int8)
    state = best.argmax(axis=1)
    for t in range(int(size.max(initial=0)) - 1, -1, -1):
        on = int(np.searchsorted(-size, -t, side="left"))
        label[start[:on] + t] = state[:on]
        state[:on] = back[start[:on] + t, state[:on]]
    return label.astype(bool)


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside `size`-word windows that occur at least twice, first occurrences included."""
    if len(words) <= size:
        return 0
    index: dict[bytes, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), dtype=np.int64, count=len(words))
    width, counts = 1, None
    while width < size:  # number the windows of twice the width by the pair of windows that they are made of
        step = min(width, size - width)
        _, codes, counts = np.unique(codes[:-step] * len(words) + codes[step:], return_inverse=True, return_counts=True)
        if len(counts) == len(codes):
            return 0
        width += step
    again = np.nonzero(counts[codes] > 1)[0]
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def _plain_figures(text: str) -> tuple[int, int, int, int, int]:
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            again += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), again,
            repeated_window_words(words))


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def rate_quality(docs: DataFrame, field: dict | None, text: str = "text") -> DataFrame:
    """`docs` plus a struct `quality` with the figures, the share of words in content lines, and the verdict."""

    @F.pandas_udf(RESULT)
    def rate(texts):
        import pandas as pd

        values = ["" if t is None else t for t in texts]
        out = pd.DataFrame([_plain_figures(t) for t in values],
                           columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")
        out["base_failed"] = (out.n_words < MIN_WORDS) | (
            100 * out.n_repeat_words > MAX_REPEATED_PERCENT * out.n_words)
        share = np.ones(len(values))
        if field and values:
            x, words, lines = line_features(values)
            content = np.where(label_lines(x, lines, field), 0, words)
            share = np.add.reduceat(content, np.cumsum(lines) - lines) / np.maximum(out.n_words, 1)
        out["content_share"] = share
        out["kept"] = ~out.base_failed & (out.content_share >= MIN_CONTENT_SHARE)
        return out

    return docs.withColumn("quality", rate(F.col(text)))


def train_on_labels(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1500) -> dict | None:
    """Train the field on about `texts_per_label` texts of each quality label (0 bad, 1 good)."""
    rated = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    counts = {r["quality"]: r["count"] for r in rated.groupBy("quality").count().collect()}
    steps = 1_000_000
    wanted = F.lit(0)
    for label, n in counts.items():
        wanted = F.when(F.col("quality") == label, min(steps, int(steps * texts_per_label / n) + 1)).otherwise(wanted)
    picked = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < wanted)

    def measure(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column("text").to_pylist(), batch.column("quality").to_pylist()):
                x, _, lines = line_features([text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([quality], pa.int32()), pa.array([x.ravel().tolist()], pa.list_(pa.float64()))],
                    names=["quality", "x"])

    # The picked labels are a few thousand small rows at any size of input.
    sample = (docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
              .select("text", F.col("quality").cast("int")).mapInArrow(measure, "quality int, x array<double>").collect())
    if not sample:
        return None
    sample.sort(key=lambda r: (r["quality"], len(r["x"]), r["x"]))  # the same field whatever order the rows come in
    x = [np.array(r["x"]).reshape(-1, FEATURES) for r in sample]
    return fit_line_field(np.concatenate(x), np.array([len(r) for r in x]), np.array([r["quality"] == 0 for r in sample]))


def quality_figures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the plain figures, the content share and whether it is kept."""
    field = train_on_labels(docs, labels)
    return rate_quality(docs.select("doc_id", "text"), field).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass; columns are unchanged."""
    field = train_on_labels(docs, labels)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    return rate_quality(packed, field).filter("quality.kept").select("doc.*")
