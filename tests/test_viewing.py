import datetime as dt

import pytest
from data_folders import sf_dir
from oracle import assert_same, duck
from pyspark.errors import AnalysisException

from tidepool.plans import viewing as V
from tidepool.sources.tables import RangeRequired, scan_range

SF = sf_dir("sf0.01")


def ts(s):
    return dt.datetime.fromisoformat(s)


# Made-up rows for the test: viewer, start and end in seconds after midnight, bytes.
SHORT_EVENING = [
    (5, 0, 40, 100), (5, 40, 100, 250), (5, 100, 130, 50),
    (5, 160, 200, 70),
    (6, 10, 20, 5),
    (6, 21, 3700, 900), (6, 3700, 3760, 100),
]
#: Viewer, session, start, end, bytes: worked out by hand from the rows above.
SHORT_EVENING_SESSIONS = [
    (5, 1, 0, 130, 400), (5, 2, 160, 200, 70), (6, 1, 10, 20, 5), (6, 2, 21, 3760, 1000),
]


def short_evening(spark):
    midnight = ts("2024-03-02 00:00:00")
    rows = [(v, midnight + dt.timedelta(seconds=a), midnight + dt.timedelta(seconds=b), "News", n) for v, a, b, n in SHORT_EVENING]
    return spark.createDataFrame(rows, "id bigint, start_time timestamp_ntz, end_time timestamp_ntz, show_name string, bytes bigint")


@pytest.mark.parametrize("bucket_seconds", [7, 60, 3600])
def test_sessions_by_hand_whatever_the_buckets(spark, bucket_seconds):
    """Small buckets cut sessions into many pieces; the stitched result must not change."""
    midnight = ts("2024-03-02 00:00:00")
    found = V.session_summary(short_evening(spark), bucket_seconds=bucket_seconds).collect()
    assert sorted(
        (r.id, r.session_number, (r.group_start_time - midnight).seconds, (r.group_end_time - midnight).seconds, r.total_bytes)
        for r in found
    ) == SHORT_EVENING_SESSIONS
    assert all(r.total_seconds == (r.group_end_time - r.group_start_time).seconds for r in found)


def odd_intervals(spark):
    # Made-up rows for the test: an overlap, a nested interval, a repeat, a reversed row, sub-second times.
    rows = [
        (9, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:10"), "A", 1),
        (9, ts("2024-01-01 00:00:02"), ts("2024-01-01 00:00:05"), "A", 2),
        (9, ts("2024-01-01 00:00:02"), ts("2024-01-01 00:00:05"), "A", 2),
        (9, ts("2024-01-01 00:00:10.700"), ts("2024-01-01 00:00:12"), "B", 3),
        (9, ts("2024-01-01 00:00:20"), ts("2024-01-01 00:00:15"), "C", 4),
        (8, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), None, 5),
    ]
    return spark.createDataFrame(rows, "id bigint, start_time timestamp_ntz, end_time timestamp_ntz, show_name string, bytes bigint")


def test_overlap_starts_new_session_and_literal_counts_nested_twice(spark):
    df = odd_intervals(spark)
    w4 = {(r.id, r.session_number): r.total_bytes for r in V.session_summary(df).collect()}
    # [0,10] and [2,5] are two sessions; [10.7,12] truncates to [10,12], but the row before it
    # in order is [2,5], whose end differs, so it starts a third session.
    assert w4 == {(8, 1): 5, (9, 1): 1, (9, 2): 2, (9, 3): 3}
    lit = {(r.id, r.session_number): r.total_bytes for r in V.literal_sessions(df).collect()}
    assert lit[(9, 1)] == 1 + 2
    assert lit[(9, 2)] == 2


def test_labels_every_row_once(spark):
    df = odd_intervals(spark)
    lab = V.labeled_sessions(df).collect()
    assert len(lab) == 4  # repeat collapsed, reversed row dropped
    assert all(r.session_start <= r.start_time for r in lab)


def test_gap_to_previous_keeps_reversed_rows(spark):
    rows = V.gaps_to_previous(odd_intervals(spark)).where("id = 9").orderBy("start_time", "end_time").collect()
    assert len(rows) == 4
    assert rows[0].prev_end is None and rows[0].gap_seconds is None
    assert rows[1].gap_seconds == -8.0
    assert rows[2].gap_seconds == pytest.approx(5.7)
    assert rows[-1].next_start is None


def test_megabytes_unknown_viewer_is_zero(spark):
    v = V.read_table(spark, SF, "viewing", "id", "bytes")
    assert V.megabytes_for(v, -12345).collect()[0].megabytes == 0.0


def test_no_registered_name_gives_rows_without_a_day_range(spark):
    stored = V.viewing_day_partitioned_table(spark, SF, table="viewing_days_test")
    days = "DATE '2024-08-05', DATE '2024-08-06'"
    part = spark.sql(f"SELECT * FROM viewing_days_test({days})")
    assert part.count() == stored.where("day BETWEEN '2024-08-05' AND '2024-08-06'").count() > 0
    assert "PartitionFilters: [isnotnull(day" in part._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(RangeRequired):
        scan_range(spark, "viewing_days_test", None, None)
    for query in ("viewing_days_test", "viewing_days_test()"):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM {query}")
    with pytest.raises(AnalysisException):
        spark.table("viewing_days_test")
    assert "viewing_days_test" not in {t.name for t in spark.catalog.listTables()}


def test_an_empty_ranged_table_has_its_columns(spark, scratch):
    V.load_interval_table(spark, V.read_table(spark, SF, "viewing").limit(0), "no_viewing_test", f"{scratch}/t")
    found = V.stored_intervals(spark, "no_viewing_test")
    assert found.count() == 0 and found.columns == [*V.VIEWING_COLUMNS, "day"]


def test_jsonl_round_trip(spark):
    lines = V.viewing_to_jsonl(spark, SF)
    schema = "id bigint, start_time timestamp_ntz, end_time timestamp_ntz, show_name string, bytes bigint"
    from pyspark.sql import functions as F

    back = lines.select(F.from_json("line", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")).select("r.*")
    orig = V.read_table(spark, SF, "viewing", *V.VIEWING_COLUMNS)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (V.viewing_session_summary, V.SESSION_SUMMARY_SQL),
        (V.viewing_session_labels, V.SESSION_LABELS_SQL),
        (V.viewing_sessions_literal, V.LITERAL_SESSIONS_SQL),
        (V.viewing_sessions_nested, V.NESTED_SESSIONS_SQL),
        (V.viewing_gap_to_previous, V.GAP_TO_PREVIOUS_SQL),
        (V.viewing_usage_span, V.USAGE_SPAN_SQL),
        (V.viewer_megabytes, V.VIEWER_MEGABYTES_SQL),
        (V.show_lookup_limit, V.SHOW_LOOKUP_SQL),
    ],
)
def test_matches_reference_sql(spark, job, sql):
    assert_same(job(spark, SF), duck(SF), sql)


def test_odd_tables(spark):
    odd = sf_dir("odd")
    assert_same(V.viewing_session_summary(spark, odd), duck(odd), V.SESSION_SUMMARY_SQL)
    assert_same(V.viewing_gap_to_previous(spark, odd), duck(odd), V.GAP_TO_PREVIOUS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_show_daily_audience(spark, scale):
    base = sf_dir(scale)
    assert_same(V.show_daily_audience(spark, base), duck(base), V.SHOW_DAILY_AUDIENCE_SQL)


def test_ticks_cover_a_span(spark):
    from tidepool.sources.ticks import ticks

    out = [r.tick for r in ticks(spark, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 10), 2.5).collect()]
    assert [(t - dt.datetime(2024, 1, 1)).total_seconds() for t in out] == [0.0, 2.5, 5.0, 7.5]


def test_insert_rows_by_name(spark, scratch):
    from tidepool.sinks.tables import insert_rows

    spark.sql("DROP TABLE IF EXISTS insert_test")
    spark.sql(f"CREATE TABLE insert_test (a INT, b STRING) USING parquet LOCATION '{scratch}/t'")
    insert_rows(spark, "insert_test", ["b", "a"], [("x", 1), ("y's", 2)])
    assert sorted((r.a, r.b) for r in spark.table("insert_test").collect()) == [(1, "x"), (2, "y's")]


@pytest.mark.parametrize("bucket_seconds", [60, 30 * 86400])
def test_sessions_do_not_depend_on_the_bucket_width(spark, bucket_seconds):
    """From a few intervals in a bucket to all of a viewer's in one."""
    v = V.read_table(spark, SF, "viewing", *V.VIEWING_COLUMNS)
    con = duck(SF)
    assert_same(V.session_summary(v, bucket_seconds), con, V.SESSION_SUMMARY_SQL)
    assert_same(V.labeled_sessions(v, bucket_seconds), con, V.SESSION_LABELS_SQL)
    assert_same(V.literal_sessions(v, bucket_seconds), con, V.LITERAL_SESSIONS_SQL)
    assert_same(V.gaps_to_previous(v, bucket_seconds), con, V.GAP_TO_PREVIOUS_SQL)


@pytest.mark.parametrize("rows_per_cell", [2, 16])
def test_literal_with_fine_containment_cells(spark, rows_per_cell):
    v = V.read_table(spark, SF, "viewing", *V.VIEWING_COLUMNS)
    assert_same(V.literal_sessions(v, rows_per_cell=rows_per_cell), duck(SF), V.LITERAL_SESSIONS_SQL)


def test_literal_on_heavily_overlapping_viewer(spark):
    # Made-up viewer for the test: every interval overlaps many others (nested and staggered).
    rows = []
    for i in range(60):
        s = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=7 * i)
        rows.append((5, s, s + dt.timedelta(seconds=30 + (i % 5) * 20), "L", i))
    df = spark.createDataFrame(rows, "id bigint, start_time timestamp_ntz, end_time timestamp_ntz, show_name string, bytes bigint")
    fine = {(r.id, r.session_number): (r.total_bytes, r.group_start_time, r.group_end_time) for r in V.literal_sessions(df, rows_per_cell=4).collect()}
    coarse = {(r.id, r.session_number): (r.total_bytes, r.group_start_time, r.group_end_time) for r in V.literal_sessions(df, rows_per_cell=10_000).collect()}
    assert fine == coarse
    spans = {(r.id, r.session_number): (r.group_start_time, r.group_end_time) for r in V.session_summary(df).collect()}
    for k, (total, s, e) in fine.items():
        assert (s, e) == spans[k]
        want = sum(b for (_, st, en, _, b) in rows if st >= s and en <= e)
        assert total == want


def test_summary_day_range_binds_and_prunes(spark):
    import os

    df = V.viewing_session_summary(spark, SF, "2024-08-10", "2024-08-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "(day#" in plan and "2024-08-10" in plan and "2024-08-12" in plan
    con = duck(SF)
    path = os.path.join(SF, "viewing.parquet")
    con.execute(
        f"CREATE OR REPLACE VIEW viewing AS SELECT * FROM read_parquet('{path}') "
        "WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-08-10' AND DATE '2024-08-12'"
    )
    assert_same(df, con, V.SESSION_SUMMARY_SQL)
