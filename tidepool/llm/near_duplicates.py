"""Near-duplicate detection with b-bit MinHash and exact confirmation.

1. Every text becomes a set of hashed five-word shingles, a signature of
   minima under many hash functions, band keys over the full minima, and the
   low bits of the minima packed into four words.
2. Documents with equal sets form one class; only its smallest id goes on.
3. Classes that share a band key are candidates.  Each is compared with the
   first document of its band bucket: first by the packed bits (equal bits,
   corrected for chance), then on the full sets.
4. Buckets that still hold several components are searched for links that the
   first documents missed, again by packed bits and then on full sets.

Comparisons run in blocks: the few documents that search a group are copied to
each block of the group's members, so that no task holds a whole group, and
pairs never leave a task unless they are links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.tables import store
from tidepool.llm.words import NON_SPACE, hash_words, mix, text_chunks
from tidepool.session import run_folder

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
#: Bits kept of each minimum, and minima in a packed 64-bit word.
KEPT_BITS, PER_WORD = 2, 32
PACKED = [f"bits_{i}" for i in range(-(-HASHES // PER_WORD))]
LOW_BITS = 0x5555555555555555
#: How far an estimate may lie under the threshold: over four standard deviations.
MARGIN = 0.17
BLOCK_ROWS = 512

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_low long, set_high long, "
    + ", ".join(f"{name} long" for name in PACKED)
    + ", bands array<long>"
)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))
    for _, _, data, offsets in text_chunks(column):
        words, first = hash_words(data, offsets, NON_SPACE)
        for start, stop in zip(first[:-1], first[1:], strict=True):
            text = words[start:stop]
            width = min(SHINGLE_WORDS, len(text))
            if not width:
                yield text
                continue
            count = len(text) - width + 1
            shingles = text[:count] * weights[0]
            for i in range(1, width):
                shingles += text[i : i + count] * weights[i]
            yield np.unique(mix(shingles + np.uint64(width)))


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of non-empty sets under each hash function: one row per function."""
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(8)) | np.uint64(1)
    shifts = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(32))
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(factors, shifts, strict=True)])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_weights = mix(np.arange(7, 7 + BAND_ROWS, dtype=np.uint64))[None, :, None]
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for row, stop, _, _ in text_chunks(texts):
            sets = list(shingle_sets(texts.slice(row, stop - row)))
            filled = [i for i, s in enumerate(sets) if len(s)]
            sums = np.zeros((2, len(sets)), np.uint64)
            packed = np.zeros((len(PACKED), len(sets)), np.uint64)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            if filled:
                minima = _minima([sets[i] for i in filled])
                keys = (minima.reshape(BANDS, BAND_ROWS, -1) * band_weights).sum(axis=1)
                bands[filled] = mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T
                low = minima & np.uint64((1 << KEPT_BITS) - 1)
                for i, bits in enumerate(low):
                    packed[i // PER_WORD, filled] |= bits << np.uint64(KEPT_BITS * (i % PER_WORD))
                sums[:, filled] = np.array([(s.sum(), mix(s + np.uint64(1)).sum()) for s in (sets[i] for i in filled)]).T
            lists = pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(row, stop - row).cast(pa.int64()),
                    pa.array(np.array([len(s) for s in sets], np.int64)),
                    *(pa.array(x.view(np.int64)) for x in (*sums, *packed)),
                    lists,
                ],
                names=["doc_id", "n_shingles", "set_low", "set_high", *PACKED, "bands"],
            )


def estimated_similarity(left: str, right: str) -> Column:
    """Estimate the Jaccard similarity from packed low bits of two struct columns."""
    different = sum(
        (
            F.bit_count((x := F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")))
                        .bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LOW_BITS)))
            for name in PACKED
        ),
        F.lit(0),
    )
    return 1 - different / HASHES / (1 - 2.0**-KEPT_BITS)


def _search_blocks(members: DataFrame, probes: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare(probes, members)`` over blocks of each group's members.

    Both sides have ``group``, ``doc_id`` and what ``compare`` reads.  A group
    is dealt into blocks of about BLOCK_ROWS members; its probes go to all.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = members.join(blocks, "group").select(
        members["*"], F.expr("pmod(xxhash64(doc_id), blocks)").alias("block"), F.lit(False).alias("is_probe")
    )
    copied = probes.join(blocks, "group").select(
        probes["*"], F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("is_probe"),
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows[rows["is_probe"]], rows[~rows["is_probe"]])

    return dealt.unionByName(copied).groupBy("group", "block").applyInPandas(run, schema)


def _links_on_full_sets(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(probes: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(probes) or not len(members):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = list(shingle_sets(pa.array(members["text"], pa.string())))
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        starts, ids = np.cumsum([0, *sizes[:-1]]), members["doc_id"].to_numpy()
        found: list[tuple[int, int]] = []
        for doc_id, own in zip(probes["doc_id"], shingle_sets(pa.array(probes["text"], pa.string())), strict=True):
            held = np.zeros(len(known), np.int64)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            held[at[known[at] == own]] = 1
            common = np.add.reduceat(held[places], starts)
            linked = 100 * common >= percent * (sizes + len(own) - common)
            found += ((doc_id, other) for other in ids[linked] if other != doc_id)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _components_to_search(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Which components hold a document that a probe may be linked with.

    Two documents are compared in the first bucket that they share.  Of two
    that both search the bucket, the one in the component of the larger id does.
    """
    least = percent / 100 - MARGIN

    def compare(probes: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(probes) or not len(members):
            return pd.DataFrame({"doc_id": [], "group": []}, dtype="int64")
        bits, components = members[PACKED].to_numpy(np.int64).view(np.uint64), members["component"].to_numpy()
        bands, settled = np.stack(members["bands"]), components == members["largest"].to_numpy()
        found: list[tuple[int, int]] = []
        for doc_id, component, bucket, own_bands, own in zip(
            probes["doc_id"], probes["component"], probes["group"], probes["bands"],
            probes[PACKED].to_numpy(np.int64).view(np.uint64), strict=True,
        ):
            other = bits ^ own
            different = np.bitwise_count((other | (other >> np.uint64(1))) & np.uint64(LOW_BITS)).sum(axis=1)
            close = 1 - different / HASHES / (1 - 2.0**-KEPT_BITS) >= least
            close &= np.where(settled, components != component, components < component)
            close &= own_bands[(bands == own_bands).argmax(axis=1)] == bucket
            found += ((doc_id, c) for c in np.unique(components[close]))
        return pd.DataFrame(found, columns=["doc_id", "group"], dtype="int64")

    return compare


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of non-space characters with A-Z read as a-z.  A document's set
    holds its distinct five-word shingles, or its whole word sequence where it
    has fewer; two documents are linked when 100 * intersection >= percent *
    union.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the row itself).

    Null and empty texts have an empty set and stand alone.  Rows without an id
    stand alone with a null component and are kept.  Rows that repeat an id
    share one component.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = store(texts.mapInArrow(_sketch, SKETCH_SCHEMA), f"{folder}/sketches")
    same_set = ["set_low", "set_high", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = store(
        filled.groupBy(*same_set).agg(
            F.min_by(F.struct("doc_id", *PACKED, "bands"), "doc_id").alias("first")
        ).select(*same_set, "first.*"),
        f"{folder}/classes",
    )

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")).where("size > 1")
    shared = store(banded.join(buckets, "band"), f"{folder}/shared-bands")
    bits = classes.select("doc_id", F.struct(*PACKED).alias("bits"))
    near = (
        shared.where("doc_id != first_id").select("doc_id", "first_id").distinct()
        .join(bits, "doc_id")
        .join(bits.select(F.col("doc_id").alias("first_id"), F.col("bits").alias("first_bits")), "first_id")
        .where(estimated_similarity("bits", "first_bits") >= percent / 100 - MARGIN)
        .select(F.col("first_id").alias("group"), "doc_id")
    )
    # The candidates grow with the corpus: a shuffle at every size, no broadcast that tips over.
    sharing = shared.select("doc_id").distinct().hint("shuffle_merge")
    candidates = store(texts.join(sharing, "doc_id"), f"{folder}/candidate-texts")
    near = store(near, f"{folder}/near")
    links = store(
        _search_blocks(
            near.join(candidates, "doc_id").select("group", "doc_id", "text"),
            near.select("group").distinct().withColumn("doc_id", F.col("group")).join(candidates, "doc_id")
            .select("group", "doc_id", "text"),
            _links_on_full_sets(percent), "a long, b long",
        ),
        f"{folder}/links",
    )
    components = connected_components(links, f"{folder}/first-components")

    labelled = shared.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    largest = (
        labelled.groupBy("band", "component").count()
        .groupBy("band").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("parts"), F.sum("count").alias("size"))
        .where("parts > 1 and size > 2")
    )
    unsettled = store(
        labelled.join(largest, "band").join(classes.select("doc_id", *PACKED, "bands"), "doc_id")
        .select(F.col("band").alias("group"), "doc_id", "component", "largest", *PACKED, "bands"),
        f"{folder}/unsettled",
    )
    searches = store(
        _search_blocks(
            unsettled, unsettled.where("component != largest"),
            _components_to_search(percent), "doc_id long, group long",
        ).distinct(),
        f"{folder}/searches",
    )
    targets = searches.select("group").distinct()
    grouped = candidates.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        F.coalesce("component", "doc_id").alias("group"), "doc_id", "text"
    )
    more = store(
        _search_blocks(
            grouped.join(targets, "group", "left_semi"), searches.join(candidates, "doc_id").select("group", "doc_id", "text"),
            _links_on_full_sets(percent), "a long, b long",
        ),
        f"{folder}/more-links",
    )
    components = connected_components(links.union(more), f"{folder}/components")

    representatives = store(
        classes.select(*same_set, "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(*same_set, F.coalesce("component", "doc_id").alias("component_id")),
        f"{folder}/representatives",
    )
    return (
        sketches.select("doc_id", *same_set).join(representatives, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component.

    Rows without an id come last; of rows with the same id one is kept.
    """
    # Ids may repeat or be missing, so rows are compared and removed by a key of their own.
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc"))
    keyed = store(keyed, f"{run_folder(docs.sparkSession, 'near-duplicates')}/rows")
    found = near_duplicate_components(keyed.select(F.col("key").alias("doc_id"), "doc.text"), percent)
    members = found.select(F.col("doc_id").alias("key"), "component_id").join(
        keyed.select("key", F.col("doc.doc_id").cast("long").alias("doc_id")), "key"
    )
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key")).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
