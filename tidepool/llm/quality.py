"""Document quality from weak labels.

Simple heuristics vote on every document: good, bad or no vote.  Expectation
maximisation over the counts of all vote patterns estimates how each heuristic
votes on good and on bad documents, and with that how likely each pattern is
good.  These likelihoods train a linear scorer over hashed byte trigrams, which
then scores every document, also where the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.llm.words import NON_SPACE, hash_words, text_chunks
from tidepool.session import run_folder

#: A heuristic votes good up to its first limit and bad from its second.
LIMITS = {
    "symbols_per_word": (0.05, 0.2),
    "capital_share": (0.15, 0.4),
    "repeated_words": (0.02, 0.1),
    "punctuation_runs_per_word": (0.02, 0.1),
    "words_per_sentence": (60, 150),
}
BAD, GOOD, SILENT = 0, 1, 2
#: A heuristic's bad vote is taken to be at least so many times likelier on a bad document.
LEAST_RATIO = 100
DIMENSIONS, SAMPLE_ROWS = 1 << 12, 4000

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _CAPITAL | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))
#: The last byte of each sentence mark, behind its others: . ! ? and those of Arabic, Indian and East Asian scripts.
_SENTENCE_MARKS = [mark.encode() for mark in ".!?؟۔।॥。！？"]
_SYMBOL = np.isin(_BYTES, list(b"#$%&*!|<>=_~^{}[]@\\+"))


def _ends_sentence(data: np.ndarray) -> np.ndarray:
    ends = np.zeros(len(data), bool)
    for mark in _SENTENCE_MARKS:
        found = data == mark[-1]
        for back, byte in enumerate(reversed(mark[:-1]), start=1):
            found[back:] &= data[:-back] == byte
            found[:back] = False
        ends |= found
    return ends


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of votes per text; texts without words get none."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    words, first = hash_words(data, offsets, NON_SPACE)
    n_words = np.diff(first)
    again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    repeated = again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]
    marks = _MARK[data]
    runs = np.zeros(len(data), bool)
    runs[1:] = marks[1:] & marks[:-1]
    some, sentences = np.maximum(n_words, 1), per_text(_ends_sentence(data))
    measures = np.stack([
        per_text(_SYMBOL[data]) / some,
        per_text(_CAPITAL[data]) / np.maximum(per_text(_LETTER[data]), 1),
        repeated / some,
        per_text(runs) / some,
        # Verse and lists have no sentences, which says nothing of them.
        np.where(sentences > 0, n_words / np.maximum(sentences, 1), np.mean(LIMITS["words_per_sentence"])),
    ], axis=1)
    low, high = np.array(list(LIMITS.values())).T
    cast = np.where(measures <= low, GOOD, np.where(measures >= high, BAD, SILENT))
    cast[n_words == 0] = SILENT
    return cast


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern is good, by expectation maximisation.

    Starts from the guess that one bad vote makes a bad document.  Kinds of bad
    documents seldom overlap, so a heuristic is often alone with its bad vote;
    LEAST_RATIO keeps the silent majority from explaining such votes away.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    one_hot = np.stack([patterns == vote for vote in (BAD, GOOD, SILENT)], axis=2)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        rates = (np.einsum("cp,pjv->cjv", weights, one_hot) + 0.1) / (weights.sum(axis=1) + 0.3)[:, None, None]
        rates[1, :, BAD] = np.minimum(rates[1, :, BAD], rates[0, :, BAD] / LEAST_RATIO)
        prior = np.log((weights.sum(axis=1) + 1) / (counts.sum() + 2))
        likely = prior[:, None] + np.einsum("pjv,cjv->cp", one_hot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return good


def features(data: np.ndarray, offsets: np.ndarray, cast: np.ndarray) -> np.ndarray:
    """Unit vectors of log counts of hashed byte trigrams, then a flag per bad vote; one row per text."""
    size = max(len(data) - 2, 0)
    wide = data.astype(np.uint32)
    grams = (wide[:size] | wide[1 : size + 1] << np.uint32(8) | wide[2 : size + 2] << np.uint32(16)) * np.uint32(0x9E3779B1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:size] == text[2 : size + 2]
    bins = text[:size] * DIMENSIONS + (grams >> np.uint32(33 - DIMENSIONS.bit_length()))
    counts = np.bincount(bins[inside], minlength=(len(offsets) - 1) * DIMENSIONS).reshape(-1, DIMENSIONS)
    vectors = np.log1p(counts, dtype=np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return np.concatenate([vectors, (cast == BAD).astype(np.float32)], axis=1)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 3 ** np.arange(len(LIMITS))
    for batch in batches:
        for row, stop, data, offsets in text_chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, stop - row), pa.array((votes(data, offsets) * places).sum(axis=1), pa.int64())],
                names=["doc_id", "pattern"],
            )


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """Logistic regression on soft labels by gradient steps with momentum."""
    chunks = text_chunks(pa.array(sample["text"], pa.string()))
    vectors = np.concatenate([features(data, offsets, votes(data, offsets)) for _, _, data, offsets in chunks])
    target = sample["good"].to_numpy(np.float32)
    # Both classes weigh the same, however rare one is.
    weight = target / max(target.sum(), 1e-6) + (1 - target) / max((1 - target).sum(), 1e-6)
    slopes, bias = np.zeros(vectors.shape[1], np.float32), 0.0
    step, bias_step = np.zeros_like(slopes), 0.0
    for _ in range(400):
        error = (1 / (1 + np.exp(-(vectors @ slopes + bias))) - target) * weight
        step = 0.9 * step - 2 * (error @ vectors + 1e-5 * slopes)
        bias_step = 0.9 * bias_step - 0.2 * float(error.sum())
        slopes, bias = slopes + step, bias + bias_step
    return pd.DataFrame({"slopes": [slopes], "bias": [bias]})


def score_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) from 0 (bad) to 1 (good).

    Votes are counted over all documents; the scorer is fitted on a sample of
    at most about ``sample_rows`` distinct texts chosen by hash.  Returns ``doc_id``,
    ``weak_label`` (what the votes alone say), ``score`` and ``good`` (score of
    one half or more).  Null texts and texts without words score 0 and are not
    good.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_vote, "doc_id long, pattern long").groupBy("pattern").count().collect()
    places = 3 ** np.arange(len(LIMITS))
    codes = np.array([row["pattern"] for row in counts], np.int64)
    sizes = np.array([row["count"] for row in counts], np.float64)
    labels = np.full(3 ** len(LIMITS), 0.5)
    if len(codes):
        labels[codes] = label_model(codes[:, None] // places % 3, sizes)

    share = min(1.0, sample_rows / max(sizes.sum(), 1))
    sampled = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).where("text != ''").dropDuplicates(["text"])
    sampled = store(sampled, f"{run_folder(spark, 'quality')}/sample")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            voted = pa.Table.from_batches(_vote(iter([batch])))["pattern"].to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(labels[voted])], names=["text", "good"])

    fitted = sampled.mapInArrow(label, "text string, good double").groupBy().applyInPandas(_fit, "slopes array<float>, bias double").first()
    slopes = np.array(fitted["slopes"] if fitted else np.zeros(DIMENSIONS + len(LIMITS)), np.float32)
    bias = fitted["bias"] if fitted else 0.0
    model = spark.sparkContext.broadcast((slopes, bias, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, bias, labels = model.value
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                cast = votes(data, offsets)
                worded = np.diff(hash_words(data, offsets, NON_SPACE)[1]) > 0
                scores = 1 / (1 + np.exp(-(features(data, offsets, cast) @ slopes + bias).astype(float)))
                scores[~worded] = 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, stop - row), pa.array(labels[(cast * places).sum(axis=1)]),
                        pa.array(scores), pa.array(scores >= 0.5),
                    ],
                    names=["doc_id", "weak_label", "score", "good"],
                )

    return texts.mapInArrow(run, "doc_id long, weak_label double, score double, good boolean")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every text of the ``documents`` table."""
    return score_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
