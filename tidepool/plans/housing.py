"""Typed load of housing text files, with a quarantine for the lines that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import text as X
from tidepool.sources.files import read_lines
from tidepool.sources.tables import read_back

NUMBERS = ["lon", "lat", "age_median", "rooms", "bedrooms", "residents", "homes", "income_index", "value"]
HEADER = ",".join([*NUMBERS, "zone"])


def typed_lines(lines: DataFrame) -> DataFrame:
    """Each ``line`` that is no header with its typed columns and ``reject_reason``.

    Nine numbers come first, then an optional zone; empty fields are NULL.  A
    line is rejected for its number of fields (``fields``) or for text where a
    number belongs (``number``); all typed columns of a rejected line are NULL.
    """
    fields = lines.where(F.col("line") != HEADER).select("line", X.csv_values("line").alias("fields"))
    numbers = F.slice("fields", 1, len(NUMBERS))
    reason = F.when(~F.size("fields").between(len(NUMBERS), len(NUMBERS) + 1), F.lit("fields")).when(
        F.exists(numbers, lambda f: (f != "") & X.decimal_or_null(f).isNull()), F.lit("number")
    )
    judged = fields.withColumn("reject_reason", reason)
    fits = F.col("reject_reason").isNull()
    return judged.select(
        "line",
        *(F.when(fits, X.decimal_or_null(F.get("fields", F.lit(i)))).alias(name) for i, name in enumerate(NUMBERS)),
        F.when(fits, F.nullif(F.get("fields", F.lit(len(NUMBERS))), F.lit(""))).alias("zone"),
        "reject_reason",
    )


def load_typed_lines(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Append the text files under ``source`` to two tables in ``folder``, in one pass.

    ``outcome=loaded`` holds the typed rows and ``outcome=rejected`` the
    quarantined lines with their reason.  Returns all rows of both.
    """
    typed = typed_lines(read_lines(spark, source))
    routed = typed.withColumn("outcome", F.when(F.col("reject_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))
    routed.write.mode("append").partitionBy("outcome").parquet(folder)
    return read_back(routed, folder).drop("outcome")


_NUMBER_COLUMNS = ",\n       ".join(
    f"CASE WHEN reject_reason IS NULL THEN CAST(nullif(f[{i}], '') AS DOUBLE) END AS {name}" for i, name in enumerate(NUMBERS, 1)
)

TYPED_LINES_SQL = f"""
WITH raw AS (
  SELECT line, regexp_extract_all(',' || line, ', *("(?:[^"]|"")*" *|[^,]*)', 1) AS r FROM housing_lines WHERE line <> '{HEADER}'
),
split AS (
  SELECT line, [CASE WHEN trim(x) LIKE '"%"' THEN trim(replace(trim(x)[2:-2], '""', '"')) ELSE trim(x) END FOR x IN r] AS f FROM raw
),
judged AS (
  SELECT line, f,
    CASE WHEN len(f) NOT IN (9, 10) THEN 'fields'
         WHEN len([x FOR x IN f[1:9] IF x <> '' AND NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')]) > 0 THEN 'number'
    END AS reject_reason
  FROM split
)
SELECT line, {_NUMBER_COLUMNS},
       CASE WHEN reject_reason IS NULL THEN nullif(f[10], '') END AS zone, reject_reason
FROM judged
"""
