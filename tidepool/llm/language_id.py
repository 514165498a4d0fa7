"""Language identification by nearest centroid over TF-IDF letter n-grams.

A text is a unit vector of hashed one- to three-letter sequences, weighted by
log counts and inverse document frequency.  Each language has several
centroids, clustered from a bounded sample of its labelled texts.  The
language of the nearest centroid by cosine wins.  Texts of no known language
also share some letters with the nearest one, and the more the longer they are,
so a text is rejected where its cosine is below what the language's own labelled
texts of that length reach.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.words import text_chunks

DIMENSIONS = 1 << 12
CENTROIDS, SAMPLE_PER_LANGUAGE, ROUNDS = 4, 1000, 8
#: A text is rejected below this share of the median cosine of labelled texts, unless
#: more than this share of them lies there too.
LEAST_OF_MEDIAN, MOST_BELOW = 0.55, 0.01
#: Lengths, in characters, of the pieces of labelled texts that show how cosines grow with length.
PIECES = [4 << i for i in range(9)]
LENGTH_CLASSES = 40
UNDETERMINED = "und"

_TEXT_EDGE = 1


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each code point, 0 for all that are no letters."""
    return np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32)


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed letter n-grams, one row per text; a text without letters has none."""
    edged = np.insert(data, offsets[1:], 0x0A)
    points = np.frombuffer(edged.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = _letters()[points]
    characters = np.cumsum((edged & 0xC0) != 0x80)
    codes[characters[offsets[1:] + np.arange(len(offsets) - 1)] - 1] = _TEXT_EDGE
    kept = codes != 0
    kept[1:] |= codes[:-1] > _TEXT_EDGE
    codes = codes[kept]
    edge = codes == _TEXT_EDGE
    row = (np.cumsum(edge) - edge) * DIMENSIONS
    codes[edge] = 0
    codes = np.concatenate([codes, np.zeros(2, np.uint32)])
    size, shift = len(codes) - 2, np.uint32(32 - DIMENSIONS.bit_length() + 1)
    inside = ~edge
    grams = codes[:size] * np.uint32(0x9E3779B1)
    bins = np.bincount((row + (grams >> shift))[codes[:size] > 0], minlength=(len(offsets) - 1) * DIMENSIONS)
    for i, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35)):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(factor) + codes[i : size + i] * np.uint32(0x27D4EB2F)
        bins += np.bincount((row + (grams >> shift))[inside], minlength=len(bins))
        inside = inside & ~np.append(edge[i:], np.ones(i, bool))
    counts = bins.reshape(-1, DIMENSIONS)
    counts[~np.bincount(row[codes[:size] > 0] // DIMENSIONS, minlength=len(counts)).astype(bool)] = 0
    return counts


def _unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _length_classes(counts: np.ndarray) -> np.ndarray:
    """Texts of one class have about as many n-grams, up to a factor of two."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)


@dataclass
class LanguageModel:
    """Centroids with their languages and least cosines by length class, and the n-gram weights."""

    languages: np.ndarray
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, documents = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            found += (ngram_counts(data, offsets) > 0).sum(axis=0)
            documents += len(offsets) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.concatenate([[documents], found]))], names=["feature", "documents"]
    )


def _least_cosines(texts: list[str], centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The cosine that a text of the language has to reach, by length class; learned from whole texts and pieces."""
    classes, cosines = [], []
    for size in [*PIECES, None]:
        # Pieces come from the start, the inside and the end of texts.
        pieces = texts if size is None else [t[(at := (len(t) - size) * (i % 4) // 3) : at + size] for i, t in enumerate(texts) if len(t) > size]
        for _, _, data, offsets in text_chunks(pa.array(pieces, pa.string())):
            counts = ngram_counts(data, offsets)
            some = counts.any(axis=1)
            classes.append(_length_classes(counts)[some])
            cosines.append((_unit_vectors(counts, weights) @ centroids.T).max(axis=1)[some])
    length, cosine = np.concatenate(classes), np.concatenate(cosines)
    least = np.zeros(LENGTH_CLASSES)
    for i in range(1, LENGTH_CLASSES):
        own = cosine[length == i]
        least[i] = min(LEAST_OF_MEDIAN * np.median(own), np.quantile(own, MOST_BELOW)) if len(own) else least[i - 1]
    return least


def _cluster(weights: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(sample["text"], pa.string())
        vectors = np.concatenate([_unit_vectors(ngram_counts(data, offsets), weights) for _, _, data, offsets in text_chunks(texts)])
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        outwards = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")
        centroids = vectors[outwards[np.arange(min(CENTROIDS, len(vectors))) * len(vectors) // CENTROIDS]]
        for _ in range(ROUNDS):
            nearest = (vectors @ centroids.T).argmax(axis=1)
            centroids = np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        least = _least_cosines(sample["text"].tolist(), centroids, weights)
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": list(centroids), "least": [least] * len(centroids)})

    return run


def _lowest_hashes(labelled: DataFrame, wanted: int) -> DataFrame:
    """Distinct texts with the lowest hashes of each language, somewhat more than ``wanted``; only these are shuffled."""
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("texts")).collect()
    shares = {row["lang"]: min(1.0, (1.3 * wanted + 50) / max(row["texts"], 1)) for row in sizes}
    limits = F.from_json(F.lit(json.dumps({lang: int((2 * share - 1) * (1 << 63)) - (share == 1) for lang, share in shares.items()})), "map<string, long>")
    return hashed.where(F.col("hash") <= limits[F.col("lang")]).dropDuplicates(["lang", "text"])


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn centroids from ``labelled`` (``text``, ``lang``); rows with a null in either are left out.

    Document frequencies cover all labelled texts.  Centroids are clustered
    from at most ``sample_per_language`` distinct texts of each language, chosen
    by hash.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    found = dict(
        labelled.select("text").mapInArrow(_document_frequencies, "feature long, documents long")
        .groupBy("feature").agg(F.sum("documents")).collect()
    )
    frequencies = np.array([found.get(i, 0) for i in range(DIMENSIONS)])
    weights = np.log((1 + found.get(-1, 0)) / (1 + frequencies)).astype(np.float32) + np.float32(1)
    by_hash = Window.partitionBy("lang").orderBy("hash")
    sample = _lowest_hashes(labelled, sample_per_language).withColumn("place", F.row_number().over(by_hash))
    sample = sample.where(F.col("place") <= sample_per_language)
    rows = sample.groupBy("lang").applyInPandas(_cluster(weights), "lang string, centroid array<float>, least array<double>").collect()
    rows.sort(key=lambda row: row["lang"])
    return LanguageModel(
        np.array([row["lang"] for row in rows], object),
        np.array([row["centroid"] for row in rows], np.float32).reshape(-1, DIMENSIONS),
        np.array([row["least"] for row in rows], float).reshape(-1, LENGTH_CLASSES),
        weights,
    )


def _predict(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the prediction for ``text`` to ``row``, a column of any type that is handed through."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                counts = ngram_counts(data, offsets)
                vectors = _unit_vectors(counts, model.weights)
                known = vectors.any(axis=1) & bool(len(model.languages))
                similar = vectors @ model.centroids.T if len(model.languages) else np.zeros((len(vectors), 1))
                least = model.least if len(model.languages) else np.zeros((1, LENGTH_CLASSES))
                nearest = similar.argmax(axis=1)
                score = np.clip(similar[np.arange(len(vectors)), nearest], 0, 1).astype(float)
                languages = np.append(model.languages, UNDETERMINED)[np.where(known, nearest, len(model.languages))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(row, stop - row),
                        pa.array(languages, pa.string()),
                        pa.array(np.where(known, score, 0.0)),
                        pa.array(~known | (score < least[nearest, _length_classes(counts)])),
                    ],
                    names=["row", "lang_pred", "score", "rejected"],
                )

    predicted = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.select("row", "text").mapInArrow(run, predicted)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to ``doc_id`` of each row.

    A null text, one without letters, and any text under a model without
    languages get ``und``, score 0 and are rejected.  A text with letters
    always gets a learned language, also when it is rejected as too far off.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string").alias("text"))
    return _predict(texts, model).withColumnRenamed("row", "doc_id")


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of all ids, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, then predict every row."""
    model = fit_languages(docs.where(~is_held_out()))
    return predict_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Remove the documents whose language is undetermined or too far from all known ones."""
    model = fit_languages(docs.where(~is_held_out()))
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return _predict(rows, model).where("not rejected").select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every text of the ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{base_dir}/documents.parquet"))
