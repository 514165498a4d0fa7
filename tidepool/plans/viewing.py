"""Jobs over viewing intervals: sessions, usage, lookups and exports.

A viewing row is one watched interval ``(id, start_time, end_time,
show_name, bytes)``.  Back-to-back intervals (end equals the next start)
form a session; any gap or overlap starts a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import sessions as S
from tidepool.session import run_folder, use_utc
from tidepool.sinks.tables import rows_per_partition, write_ranged_table
from tidepool.sources.tables import ALL_DATES, read_table, scan_range

ORDER = ["start_time", "end_time", "bytes", "show_name"]
VIEWING_COLUMNS = ["id", "start_time", "end_time", "show_name", "bytes"]
INTERVAL_TABLE = "viewing_intervals"
INTERVAL_TABLE_COMMENT = "Watched intervals per viewer, one row per interval, partitioned by day of start_time"


def seconds_ntz(c: str):
    """Truncate a TIMESTAMP_NTZ column to whole seconds, keeping its type."""
    return F.date_trunc("second", F.col(c)).cast("timestamp_ntz").alias(c)


def valid_intervals(df: DataFrame) -> DataFrame:
    """Times truncated to whole seconds; intervals ending before they start dropped.

    Exact repeats are removed later, in the partitioning the session
    windows use, so that the removal costs no extra shuffle.
    """
    out = df.select("id", seconds_ntz("start_time"), seconds_ntz("end_time"), "show_name", "bytes")
    return out.where(F.col("end_time") >= F.col("start_time"))


def session_summary(intervals: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per (id, session_number): bounds, whole seconds between them and total bytes."""
    valid = valid_intervals(intervals)
    s = S.summarize_runs(valid, "id", ORDER, measure="bytes", bucket_seconds=bucket_seconds, distinct=True)
    return s.select(
        "id",
        "session_number",
        F.col("session_start").alias("group_start_time"),
        F.col("session_end").alias("group_end_time"),
        F.timestamp_diff("SECOND", "session_start", "session_end").cast("long").alias("total_seconds"),
        F.col("total").cast("long").alias("total_bytes"),
    )


def load_interval_table(spark: SparkSession, intervals: DataFrame, table: str, location: str) -> None:
    """Drop and recreate the interval table, partitioned by day of start_time and readable by a range of days only."""
    data = intervals.select(*VIEWING_COLUMNS, F.to_date("start_time").alias("day"))
    write_ranged_table(spark, data, table, location, "day", INTERVAL_TABLE_COMMENT)


def _day(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def stored_intervals(spark: SparkSession, table: str, from_day=None, to_day=None) -> DataFrame:
    """Rows of the interval table whose start day lies in [from_day, to_day]; a missing bound leaves that side open."""
    first, last = ALL_DATES
    return scan_range(spark, table, _day(from_day) or first, _day(to_day) or last)


def viewing_session_summary(spark: SparkSession, sf_dir: str, from_day=None, to_day=None) -> DataFrame:
    """Flagship: load the interval table, then summarise each viewer's sessions."""
    use_utc(spark)
    load_interval_table(spark, read_table(spark, sf_dir, "viewing"), INTERVAL_TABLE, run_folder(spark, INTERVAL_TABLE))
    return session_summary(stored_intervals(spark, INTERVAL_TABLE, from_day, to_day).select(*VIEWING_COLUMNS))


def labeled_sessions(intervals: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each distinct valid interval with its session number and the session's bounds."""
    valid = valid_intervals(intervals)
    labeled = S.label_runs(valid, "id", ORDER, bucket_seconds=bucket_seconds, distinct=True)
    return S.session_bounds(labeled, "id").select(
        *VIEWING_COLUMNS, "session_number", "session_start", "session_end"
    )


def viewing_session_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labeled_sessions(read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS))


def literal_sessions(
    intervals: DataFrame,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
    rows_per_cell: int = S.ROWS_PER_CELL,
) -> DataFrame:
    """Sessions by pairing the nth start with the nth end, then gathering contained intervals.

    Starts are the rows that begin a session and ends the rows that close
    one, so the nth pair spans exactly session n; the span then collects
    every interval of the viewer lying inside it, which with overlaps can
    be an interval of another session too.

    The containment join cuts busy hours of a viewer into cells of about
    ``rows_per_cell`` intervals, so the (span, interval) pairs it tests stay
    linear in the intervals.
    """
    valid = valid_intervals(intervals)
    spans = S.summarize_runs(valid, "id", ORDER, bucket_seconds=bucket_seconds, distinct=True).select(
        "id", "session_number", F.col("session_start").alias("span_start"), F.col("session_end").alias("span_end")
    )
    rows = S.bucketed_rows(valid, "id", "start_time", bucket_seconds, distinct=True)
    members = S.contained_in_spans(rows, spans, "id", bucket_seconds=bucket_seconds, rows_per_cell=rows_per_cell)
    out = members.groupBy("id", "session_number").agg(
        F.min("start_time").alias("group_start_time"),
        F.max("end_time").alias("group_end_time"),
        F.sum("bytes").alias("total_bytes"),
    )
    return out.select(
        "id",
        "session_number",
        "group_start_time",
        "group_end_time",
        F.timestamp_diff("SECOND", "group_start_time", "group_end_time").cast("long").alias("total_seconds"),
        F.col("total_bytes").cast("long"),
    )


def viewing_sessions_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return literal_sessions(read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS))


def nested_sessions(intervals: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session with its intervals as an ordered array of records."""
    valid = valid_intervals(intervals)
    labeled = S.label_runs(valid, "id", ORDER, bucket_seconds=bucket_seconds, distinct=True)
    rec = F.struct("start_time", "end_time", "bytes", "show_name")
    return labeled.groupBy("id", "session_number").agg(F.sort_array(F.collect_list(rec)).alias("intervals"))


def viewing_sessions_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nested_sessions(read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS))


def gaps_to_previous(intervals: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Previous end, next start and the gap in seconds, at full precision."""
    labeled = S.label_runs(intervals, "id", ORDER, bucket_seconds=bucket_seconds, distinct=True)
    gap = (F.unix_micros(F.col("start_time").cast("timestamp")) - F.unix_micros(F.col("prev_end").cast("timestamp"))) / 1e6
    return labeled.select(*VIEWING_COLUMNS, "prev_end", "next_start", gap.alias("gap_seconds"))


def viewing_gap_to_previous(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gaps_to_previous(read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS))


def megabytes_for(intervals: DataFrame, viewer_id) -> DataFrame:
    """One row: megabytes one viewer used; zero, never empty, for an unknown viewer."""
    total = F.coalesce(F.sum("bytes"), F.lit(0))
    return intervals.where(F.col("id") == F.lit(viewer_id)).agg((total * 0.000001).cast("double").alias("megabytes"))


def viewer_megabytes(spark: SparkSession, sf_dir: str, viewer_id=None) -> DataFrame:
    """Megabytes of ``viewer_id``; by default the smallest id in the table."""
    v = read_table(spark, sf_dir, "viewing", "id", "bytes")
    if viewer_id is None:
        viewer_id = v.agg(F.min("id")).first()[0]
    return megabytes_for(v, viewer_id)


def usage_span(intervals: DataFrame) -> DataFrame:
    """Per viewer: total bytes, first and last time seen and the seconds between."""
    agg = intervals.groupBy("id").agg(
        F.sum("bytes").alias("total_bytes"),
        F.min("start_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
    )
    span = (F.unix_micros(F.col("last_seen").cast("timestamp")) - F.unix_micros(F.col("first_seen").cast("timestamp"))) / 1e6
    return agg.select("id", F.col("total_bytes").cast("long"), "first_seen", "last_seen", span.alias("span_seconds"))


def viewing_usage_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    return usage_span(read_table(spark, sf_dir, "viewing", "id", "start_time", "end_time", "bytes"))


def viewing_day_partitioned_table(spark: SparkSession, sf_dir: str, table: str = "viewing_by_day") -> DataFrame:
    """Create the described, day-partitioned table, load every row and read it back by day range."""
    use_utc(spark)
    folder = run_folder(spark, table)
    load_interval_table(spark, read_table(spark, sf_dir, "viewing"), table, f"{folder}/table")
    stored = scan_range(spark, table, *ALL_DATES)
    rows_per_partition(stored, "day").write.parquet(f"{folder}/rows_per_day")
    return stored


def write_json_lines(df: DataFrame, folder: str) -> None:
    """JSON lines files, one object per row, nulls kept and times to the microsecond."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(folder)
    )


def viewing_to_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write viewing rows as JSON lines and return the written lines."""
    folder = run_folder(spark, "viewing_jsonl")
    write_json_lines(read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def show_on_day(intervals: DataFrame, show: str, day, limit: int = 100) -> DataFrame:
    """At most ``limit`` rows of one show starting on one day, ranked in a repeatable order.

    The sort runs as a top-k per partition followed by one small merge, not
    as a global sort of the matches.
    """
    day = _day(day)
    hits = intervals.where(
        (F.col("show_name") == F.lit(show))
        & (F.col("start_time") >= F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))
        & (F.col("start_time") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    )
    order = ["start_time", "id", "end_time", "bytes"]
    top = hits.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *VIEWING_COLUMNS)


def viewing_show_day_default(v: DataFrame):
    """The (show, day) pair with the most rows: ties go to the earlier day, then the smaller name."""
    row = (
        v.groupBy("show_name", F.to_date("start_time").alias("day"))
        .count()
        .orderBy(F.desc("count"), "day", "show_name")
        .first()
    )
    return row["show_name"], row["day"]


def show_lookup_limit(spark: SparkSession, sf_dir: str, show: str | None = None, day=None) -> DataFrame:
    v = read_table(spark, sf_dir, "viewing", *VIEWING_COLUMNS)
    if show is None or day is None:
        show, day = viewing_show_day_default(v)
    return show_on_day(v, show, day)


def show_title_key(c: str = "show_name"):
    """A show title for grouping: surrounding spaces removed, inner runs of spaces collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def daily_audience(intervals: DataFrame) -> DataFrame:
    """Per day of start and show title: distinct viewers, intervals watched and bytes.

    Titles that differ only in case or spacing are one show.  Distinct
    viewers are counted from a (day, show, viewer) partial aggregate, so a
    viewer with very many intervals adds one row per task, not its rows.
    """
    keyed = intervals.select(
        F.to_date("start_time").alias("day"), show_title_key().alias("show"), "id", "bytes"
    )
    per_viewer = keyed.groupBy("day", "show", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("bytes").alias("_b")
    )
    return per_viewer.groupBy("day", "show").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("_n").alias("intervals"),
        F.sum("_b").cast("long").alias("bytes"),
    )


def show_daily_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_audience(read_table(spark, sf_dir, "viewing", "id", "start_time", "show_name", "bytes"))


# Reference SQL (DuckDB, tables as views under their names) used by the tests.

SHOW_DAILY_AUDIENCE_SQL = """
SELECT CAST(start_time AS DATE) AS day, lower(trim(regexp_replace(show_name, '\\s+', ' ', 'g'))) AS show,
       count(DISTINCT id) AS viewers, count(*) AS intervals, CAST(sum(bytes) AS BIGINT) AS bytes
FROM viewing GROUP BY 1, 2
"""

VALID_INTERVALS_SQL = """
    SELECT DISTINCT id, date_trunc('second', start_time) AS start_time,
           date_trunc('second', end_time) AS end_time, show_name, bytes
    FROM viewing
    WHERE date_trunc('second', end_time) >= date_trunc('second', start_time)
"""

SESSION_LABELS_SQL = f"""
WITH r AS ({VALID_INTERVALS_SQL}),
f AS (
  SELECT *, CASE WHEN lag(end_time) OVER w IS NULL OR start_time <> lag(end_time) OVER w
            THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY id ORDER BY start_time, end_time, bytes, show_name)
),
s AS (
  SELECT *, sum(st) OVER (PARTITION BY id ORDER BY start_time, end_time, bytes, show_name
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM f
)
SELECT id, start_time, end_time, show_name, bytes, CAST(sn AS INTEGER) AS session_number,
       min(start_time) OVER (PARTITION BY id, sn) AS session_start,
       max(end_time) OVER (PARTITION BY id, sn) AS session_end
FROM s
"""

SESSION_SUMMARY_SQL = f"""
SELECT id, session_number, min(start_time) AS group_start_time, max(end_time) AS group_end_time,
       CAST(date_diff('second', min(start_time), max(end_time)) AS BIGINT) AS total_seconds,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({SESSION_LABELS_SQL}) GROUP BY id, session_number
"""

NESTED_SESSIONS_SQL = f"""
SELECT id, session_number,
       list(struct_pack(start_time := start_time, end_time := end_time, bytes := bytes, show_name := show_name)
            ORDER BY start_time, end_time, bytes, show_name) AS intervals
FROM ({SESSION_LABELS_SQL}) GROUP BY id, session_number
"""

LITERAL_SESSIONS_SQL = f"""
WITH l AS ({SESSION_LABELS_SQL}),
spans AS (SELECT DISTINCT id, session_number, session_start, session_end FROM l),
m AS (
  SELECT s.id, s.session_number, r.start_time, r.end_time, r.bytes
  FROM spans s JOIN ({VALID_INTERVALS_SQL}) r
    ON r.id = s.id AND r.start_time >= s.session_start AND r.end_time <= s.session_end
)
SELECT id, session_number, min(start_time) AS group_start_time, max(end_time) AS group_end_time,
       CAST(date_diff('second', min(start_time), max(end_time)) AS BIGINT) AS total_seconds,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM m GROUP BY id, session_number
"""

GAP_TO_PREVIOUS_SQL = """
WITH r AS (SELECT DISTINCT id, start_time, end_time, show_name, bytes FROM viewing)
SELECT id, start_time, end_time, show_name, bytes,
       lag(end_time) OVER w AS prev_end, lead(start_time) OVER w AS next_start,
       (epoch_us(start_time) - epoch_us(lag(end_time) OVER w)) / 1e6 AS gap_seconds
FROM r WINDOW w AS (PARTITION BY id ORDER BY start_time, end_time, bytes, show_name)
"""

USAGE_SPAN_SQL = """
SELECT id, CAST(sum(bytes) AS BIGINT) AS total_bytes, min(start_time) AS first_seen, max(end_time) AS last_seen,
       (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS span_seconds
FROM viewing GROUP BY id
"""

VIEWER_MEGABYTES_SQL = """
SELECT CAST(coalesce(sum(bytes), 0) * 0.000001 AS DOUBLE) AS megabytes
FROM viewing WHERE id = (SELECT min(id) FROM viewing)
"""

DAY_PARTITIONED_SQL = """
SELECT id, start_time, end_time, show_name, bytes, CAST(start_time AS DATE) AS day FROM viewing
"""

SHOW_LOOKUP_SQL = """
WITH pick AS (
  SELECT show_name, CAST(start_time AS DATE) AS day, count(*) AS n FROM viewing
  GROUP BY 1, 2 ORDER BY n DESC, day, show_name LIMIT 1
),
hits AS (
  SELECT v.* FROM viewing v JOIN pick p
    ON v.show_name = p.show_name AND CAST(v.start_time AS DATE) = p.day
)
SELECT CAST(row_number() OVER (ORDER BY start_time, id, end_time, bytes) AS INTEGER) AS rank,
       id, start_time, end_time, show_name, bytes
FROM hits QUALIFY rank <= 100
"""
