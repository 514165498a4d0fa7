"""Jobs over text and arrays: word counts, CSV lines, vector chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import text as X
from tidepool.session import run_folder
from tidepool.sources.tables import read_table


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Case-sensitive word counts with ``word: count`` lines; partial counts absorb common words."""
    tokens = texts.select(F.explode(X.words(column)).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("word", "count", X.count_line("word", "count").alias("line"))


def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts read back from ``word: count`` text lines (words never contain ': ')."""
    lines = spark.read.text(folder).select(F.col("value").alias("line"))
    parts = F.split(F.col("line"), ": ", 2)
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count"), "line")


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts over every document text, written once as sharded ``word: count`` text files."""
    counts = count_words(read_table(spark, sf_dir, "documents", "text"))
    folder = run_folder(spark, "word_count")
    counts.select("line").write.mode("overwrite").text(f"{folder}/lines")
    return read_count_lines(spark, f"{folder}/lines")


def housing_csv_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = read_table(spark, sf_dir, "housing_lines", "ordinal", "line")
    fields = X.csv_fields("line")
    return lines.select("ordinal", F.size(fields).alias("n_fields"), fields.alias("fields"))


def ratio_buckets(lines: DataFrame, buckets: int = 3) -> DataFrame:
    """Deal lines into buckets by ordinal and sum ``field8 / field4 * 10`` per bucket.

    Fields come from splitting on every comma and trimming; a line counts
    with at least 9 fields, both fields finite decimals and field 4 non-zero.
    """
    parts = F.split(F.col("line"), ",")
    f4 = X.decimal_or_null(F.get(parts, 4))
    f8 = X.decimal_or_null(F.get(parts, 8))
    usable = (F.size(parts) >= 9) & f4.isNotNull() & f8.isNotNull() & (f4 != 0)
    rows = lines.where(usable).select(
        (F.pmod("ordinal", F.lit(buckets)) + 1).cast("int").alias("bucket"), (F.try_divide(f8, f4) * 10).alias("ratio")
    )
    return rows.groupBy("bucket").agg(F.sum("ratio").alias("total"))


def housing_ratio_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ratio_buckets(read_table(spark, sf_dir, "housing_lines", "ordinal", "line"))


def chunks(df: DataFrame, key: str, array: str, size: int = 50) -> DataFrame:
    """Consecutive chunks of ``size`` elements per row, numbered from 0; null or empty arrays give none."""
    a = F.col(array)
    n = F.size(a)
    starts = F.sequence(F.lit(0), F.ceil(n / F.lit(size)).cast("int") - 1)
    pieces = F.when(n > 0, F.transform(starts, lambda i: F.slice(a, i * size + 1, size)))
    return df.select(key, F.posexplode(pieces).alias("chunk_index", "chunk")).select(
        key, F.col("chunk_index").cast("int"), "chunk"
    )


def embedding_chunks(spark: SparkSession, sf_dir: str, size: int = 50) -> DataFrame:
    return chunks(read_table(spark, sf_dir, "embeddings", "vec_id", "embedding"), "vec_id", "embedding", size)


HOUSING_RATIO_SQL = """
WITH p AS (
  SELECT ordinal, string_split(line, ',') AS f FROM housing_lines
),
t AS (
  SELECT ordinal, trim(f[5]) AS a, trim(f[9]) AS b FROM p WHERE len(f) >= 9
),
n AS (
  SELECT ordinal, CAST(a AS DOUBLE) AS f4, CAST(b AS DOUBLE) AS f8 FROM t
  WHERE regexp_full_match(a, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND regexp_full_match(b, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
)
SELECT CAST(ordinal % 3 + 1 AS INTEGER) AS bucket, sum(f8 / f4 * 10) AS total FROM n WHERE f4 <> 0 GROUP BY 1
"""

EMBEDDING_CHUNKS_SQL = """
WITH e AS (SELECT vec_id, embedding, len(embedding) AS n FROM embeddings WHERE len(embedding) > 0),
c AS (SELECT vec_id, embedding, unnest(range(0, CAST(ceil(n / 50.0) AS BIGINT))) AS i FROM e)
SELECT vec_id, CAST(i AS INTEGER) AS chunk_index, embedding[i * 50 + 1 : i * 50 + 50] AS chunk FROM c
"""
