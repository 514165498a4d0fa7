"""Gaps and islands over time intervals, split so that no key is one task.

A viewer can hold a large share of all intervals, so a plain window
``PARTITION BY id ORDER BY start_time`` would put that viewer in one task.
Instead each key's timeline is cut into fixed time buckets of its start
time.  Windows run per (key, bucket); a small per-bucket summary (one row
per key and bucket) carries the previous bucket's last row and the running
count of session starts across bucket borders, and is joined back on
(key, bucket), which is how the rows are already partitioned.

The bucket width bounds the work of one task, and the plan is the same for
every key, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
#: Intervals of one key that a containment join compares with a span at once.
ROWS_PER_CELL = 256


def time_bucket(c, seconds: int) -> Column:
    """Index of the ``seconds``-wide bucket holding time ``c`` (epoch aligned).

    A missing time falls in bucket 0.  The result is never NULL, so joins on
    the bucket infer no extra filter on one side only, and Spark can reuse
    one shuffle of the rows for every branch that reads them.
    """
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col.cast("timestamp"))
    return F.coalesce(F.floor(micros / F.lit(seconds * 1_000_000)).cast("long"), F.lit(0).cast("long"))


def _ordered_struct(order, value: str, alias: str) -> Column:
    fields = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order)]
    return F.struct(*fields, F.col(value).alias(alias))


def touching(start: Column, prev_end: Column) -> Column:
    """Break rule of back-to-back intervals: a row continues only if it starts at the previous end."""
    return ~start.eqNullSafe(prev_end)


def past_end(start: Column, prev_end: Column) -> Column:
    """Break rule of half-open covers: a row continues only if it starts before the previous end."""
    return start >= prev_end


def bucketed_rows(df: DataFrame, key: str, start: str, bucket_seconds: int, distinct: bool = False) -> DataFrame:
    """Rows with their time bucket ``_b``, hash-partitioned on (key, bucket), optionally distinct."""
    rows = df.withColumn("_b", time_bucket(start, bucket_seconds)).repartition(key, "_b")
    return rows.distinct() if distinct else rows


def _bucketed_runs(
    df: DataFrame, key: str, order, start: str, end: str, bucket_seconds: int, distinct: bool = False,
    breaks=touching,
):
    """Per-row local run state plus the per-bucket summary that stitches buckets.

    Rows are hash-partitioned once on (key, bucket).  That one exchange also
    serves ``distinct`` (the bucket is a function of the row, so exact copies
    meet in the same partition), the windows and the join back.
    """
    rows = bucketed_rows(df, key, start, bucket_seconds, distinct)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_prev_local": F.lag(end).over(w),
            "_next_local": F.lead(start).over(w),
            "_has_next": F.lead(F.lit(True)).over(w).isNotNull(),
        }
    )
    rows = rows.withColumn(
        "_ls", F.when((F.col("_rn") > 1) & breaks(F.col(start), F.col("_prev_local")), 1).otherwise(0)
    ).withColumn("_run", F.sum("_ls").over(running))

    wb = Window.partitionBy(key).orderBy("_b")
    buckets = rows.groupBy(key, "_b").agg(
        F.max(_ordered_struct(order, end, "_v"))["_v"].alias("_last_end"),
        F.min(_ordered_struct(order, start, "_v"))["_v"].alias("_first_start"),
        F.sum("_ls").alias("_local_starts"),
    )
    buckets = buckets.withColumns(
        {
            "_prev_bucket_end": F.lag("_last_end").over(wb),
            "_next_bucket_start": F.lead("_first_start").over(wb),
        }
    )
    buckets = buckets.withColumn(
        "_first_is_start",
        F.when(
            F.col("_prev_bucket_end").isNull()
            | breaks(F.col("_first_start"), F.col("_prev_bucket_end")),
            1,
        ).otherwise(0),
    )
    buckets = buckets.withColumn(
        "_starts_before",
        F.coalesce(
            F.sum(F.col("_first_is_start") + F.col("_local_starts")).over(
                wb.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(key, "_b", "_prev_bucket_end", "_next_bucket_start", "_first_is_start", "_starts_before")
    return rows, buckets


def label_runs(
    df: DataFrame,
    key: str,
    order,
    start: str = "start_time",
    end: str = "end_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    distinct: bool = False,
    breaks=touching,
) -> DataFrame:
    """Label each row with its neighbours and session in the per-key order.

    ``order`` must begin with ``start``.  Adds ``prev_end`` (end of the
    previous row, NULL on the key's first row), ``next_start`` (start of the
    next row, NULL on the last row), ``is_start`` (first row, or start differs
    from the previous end: a gap or an overlap) and ``session_number``
    (1, 2, ... per key).  With ``distinct`` exact repeated rows count once.
    ``breaks(start, prev_end)`` decides when a row opens a new session; the
    previous end is the end of the previous row in ``order``, which must not
    decrease along that order.
    """
    rows, buckets = _bucketed_runs(df, key, order, start, end, bucket_seconds, distinct, breaks)
    j = rows.join(buckets, [key, "_b"])
    first = F.col("_rn") == 1
    out = j.withColumns(
        {
            "prev_end": F.when(first, F.col("_prev_bucket_end")).otherwise(F.col("_prev_local")),
            "next_start": F.when(F.col("_has_next"), F.col("_next_local")).otherwise(
                F.col("_next_bucket_start")
            ),
            "is_start": F.when(first, F.col("_first_is_start") == 1).otherwise(F.col("_ls") == 1),
            "session_number": (
                F.col("_starts_before") + F.col("_first_is_start") + F.col("_run")
            ).cast("int"),
        }
    )
    return out.drop(
        "_b", "_rn", "_prev_local", "_next_local", "_has_next", "_ls", "_run",
        "_prev_bucket_end", "_next_bucket_start", "_first_is_start", "_starts_before",
    )


def summarize_runs(
    df: DataFrame,
    key: str,
    order,
    start: str = "start_time",
    end: str = "end_time",
    measure: str = "bytes",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    distinct: bool = False,
) -> DataFrame:
    """One row per (key, session_number): earliest start, latest end, summed measure.

    Rows are first reduced to one partial row per bucket-local run, inside
    the partitions the windows already produced; only those partial rows are
    joined to the bucket summary and re-aggregated, so the join and the last
    shuffle carry far fewer rows than the input.
    """
    rows, buckets = _bucketed_runs(df, key, order, start, end, bucket_seconds, distinct)
    partial = rows.groupBy(key, "_b", "_run").agg(
        F.min(start).alias("_s"), F.max(end).alias("_e"), F.sum(measure).alias("_m")
    )
    j = partial.join(buckets.select(key, "_b", "_first_is_start", "_starts_before"), [key, "_b"])
    j = j.withColumn(
        "session_number",
        (F.col("_starts_before") + F.col("_first_is_start") + F.col("_run")).cast("int"),
    )
    return j.groupBy(key, "session_number").agg(
        F.min("_s").alias("session_start"),
        F.max("_e").alias("session_end"),
        F.sum("_m").alias("total"),
    )


def session_bounds(labeled: DataFrame, key: str, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Attach each session's earliest start and latest end to its rows.

    A grouped aggregate joined back (not a window), so adaptive execution
    can split a very large session across tasks.
    """
    bounds = labeled.groupBy(key, "session_number").agg(
        F.min(start).alias("session_start"), F.max(end).alias("session_end")
    )
    return labeled.join(bounds, [key, "session_number"])


def contained_in_spans(
    rows: DataFrame,
    spans: DataFrame,
    key: str,
    start: str = "start_time",
    end: str = "end_time",
    span_start: str = "span_start",
    span_end: str = "span_end",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Range join: pair each span with the rows whose interval lies inside it.

    ``rows`` carry their bucket ``_b`` (from :func:`bucketed_rows`).  Every
    (key, bucket) is cut into equal cells of time, as many as give about
    ``rows_per_cell`` rows each.  Spans are expanded over the cells they cover
    in buckets that hold rows, joined on (key, bucket, cell of the row's
    start), and tested.  The pairs tested so grow linearly with the rows, also
    where one key has a burst of them, and no key's rows meet all of its spans.
    """
    size = bucket_seconds * 1_000_000
    cells = rows.groupBy(key, "_b").agg(F.ceil(F.count(F.lit(1)) / rows_per_cell).alias("_cells"))

    def cell(time: str) -> Column:
        """The cell of a time in bucket ``_b``; times outside count to the nearest cell."""
        into = F.unix_micros(F.col(time).cast("timestamp")) - F.col("_b") * size
        inside = F.greatest(F.lit(0), F.least(into, F.lit(size - 1)))
        return F.floor(inside * F.col("_cells") / size)

    covered = F.sequence(time_bucket(span_start, bucket_seconds), time_bucket(F.greatest(span_start, span_end), bucket_seconds))
    s = spans.withColumn("_b", F.explode(covered)).join(cells, [key, "_b"])
    s = s.withColumn("_cell", F.explode(F.sequence(cell(span_start), F.greatest(cell(span_start), cell(span_end))))).drop("_cells")
    r = rows.join(cells, [key, "_b"]).withColumn("_cell", cell(start)).drop("_cells")
    inside = (F.col(start) >= F.col(span_start)) & (F.col(end) <= F.col(span_end))
    return r.join(s, [key, "_b", "_cell"]).where(inside).drop("_b", "_cell")
