"""Language identification with multinomial naive Bayes over character n-grams.

Texts are lower-cased, every run of other characters than letters counts as a
space, and each group of two and three characters is hashed to one of
`BUCKETS` columns.  Counts per language are summed by Spark; the resulting
matrix of log-probabilities (languages x BUCKETS, a few MB) is broadcast and
texts are scored in batches: one gather and one sum per text, no shuffle.

Defined results: a text that is null or has no letter is `und` with score 0,
as is every text when there is nothing to learn from.  Ties go to the
language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.texts import code_points, letter_table, pieces_of

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNKNOWN = "und"
_CHUNK = 400_000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages, float32


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with one space for each run of non-letters."""
    codes = code_points(text.lower())
    letters = letter_table()[codes]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    return np.where(letters, codes, np.uint32(32))[keep]


def _columns(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the hashed column of the n-gram starting at each place."""
    mixed = codes.astype(np.uint32)
    for n in range(2, max(ORDERS) + 1):
        if len(codes) < n:
            return
        mixed = (mixed[:-1] * np.uint32(0x9E3779B1)) ^ (codes[n - 1:] + np.uint32(n))
        if n in ORDERS:
            yield n, ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.int64) % BUCKETS


def _chunks(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Overlapping pieces of bounded length, so that a huge text needs little memory."""
    for i in range(0, max(len(codes), 1), _CHUNK):
        yield codes[i: i + _CHUNK]


def _count_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for codes in _chunks(_letters(text)):
                for _, columns in _columns(codes):
                    total += np.bincount(columns, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
            names=["lang", "bucket", "n"],
        )


def fit_language_model(docs: DataFrame, docs_per_language: int = 4000) -> LanguageModel:
    """Learn from `docs` (text, lang), from about `docs_per_language` texts of each language.

    Where a language has more texts, a hash of the text picks them.  Rows whose
    text or language is null are not used.
    """
    labelled = docs.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    per_language = {r["lang"]: r["count"] for r in docs.filter("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not per_language:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))
    steps = 1_000_000
    share = F.create_map(*[
        F.lit(x) for lang, n in per_language.items() for x in (lang, min(steps, int(steps * docs_per_language / n) + 1))
    ])
    picked = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) < share[F.col("lang")])
    counted = (
        picked.mapInArrow(_count_columns, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        counts[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _scores(texts: list[str], log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed log-probabilities per text and language, and letters per text."""
    total = np.zeros((len(texts), log_prob.shape[1]))
    letters = np.zeros(len(texts), dtype=np.int64)
    for i, j in pieces_of(texts, _CHUNK):
        parts = [_letters(t) for t in texts[i:j]]
        sizes = np.array([len(p) for p in parts])
        letters[i:j] = sizes
        # Texts are parted by a space, so an n-gram may reach into the next text by two characters.
        joined = np.concatenate([np.append(p, np.uint32(32)) for p in parts])
        owner = np.repeat(np.arange(i, j), sizes + 1)
        for start in range(0, len(joined), _CHUNK):
            own = owner[start: start + _CHUNK]
            first = np.concatenate([[0], np.nonzero(np.diff(own))[0] + 1])
            for _, columns in _columns(joined[start: start + _CHUNK]):
                inside = first[first < len(columns)]
                sums = np.add.reduceat(log_prob[columns], inside, axis=0, dtype=np.float64)
                total[own[inside]] += sums
    return total, letters


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the share of belief in that language (0 to 1)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.languages, model.log_prob))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        languages, log_prob = shared.value
        values = ["" if t is None else t for t in texts]
        if not languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(values), "score": 0.0})
        total, letters = _scores(values, log_prob)
        # Neighbouring n-grams repeat each other's evidence: count each letter once.
        evidence = total / len(ORDERS) / max(ORDERS)
        belief = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        found = letters > 0
        return pd.DataFrame({
            "lang_pred": np.where(found, np.array(languages, dtype=object)[best], UNKNOWN),
            "score": np.where(found, belief[np.arange(len(best)), best], 0.0),
        })

    guess = predict(F.col(text))
    return docs.withColumn("_guess", guess).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")], "_guess.lang_pred", "_guess.score")


def is_held_out(doc_id: Column | str, fold: int = 2, folds: int = 4) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == fold


def predict_languages(docs: DataFrame) -> DataFrame:
    """Per document its predicted language; the held-out fold is never learned from."""
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    held = docs.select("doc_id", "text", is_held_out("doc_id").alias("held_out"))
    return detect_language(held, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with at least `min_score`; columns are unchanged."""
    columns = docs.columns
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    guessed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col("text"))
    known = detect_language(guessed, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return known.select("doc.*")
