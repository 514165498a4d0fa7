"""Operators on small hand-built rows, including odd ones (nulls, ties, repeats)."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import enrich, stats

T0 = dt.datetime(2024, 8, 1)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_join_checked_same_result_with_and_without_broadcast(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "n")], "k int, v string")
    small = spark.createDataFrame([(1, 10), (3, 30)], "k int, w int")
    a = sorted(enrich.join_checked(big, small, "k", "left").collect(), key=repr)
    b = sorted(enrich.join_checked(big, small, "k", "left", byte_limit=0).collect(), key=repr)
    assert a == b and len(a) == 4


def test_as_of_lookup_edges(spark):
    versions = spark.createDataFrame(
        [("k1", t(0), 1), ("k1", t(10), 2), ("k1", t(10), 2), ("k2", t(5), 7)],
        "key string, valid_from timestamp, acct int",
    )
    events = spark.createDataFrame(
        [(1, "k1", t(-1)), (2, "k1", t(0)), (3, "k1", t(9)), (4, "k1", t(10)), (5, "k2", t(4)), (6, None, t(20)), (7, "zz", t(20))],
        "id int, key string, at timestamp",
    )
    got = {r.id: (r.acct, r.valid_from) for r in enrich.as_of_lookup(events, versions, "key", "at", "valid_from", "acct").collect()}
    assert got == {1: (None, None), 2: (1, t(0)), 3: (1, t(0)), 4: (2, t(10)), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_latest_versions_ignores_repeats(spark):
    versions = spark.createDataFrame(
        [("k1", t(0), 1), ("k1", t(10), 2), ("k1", t(10), 2)], "key string, valid_from timestamp, acct int"
    )
    assert [(r.key, r.acct) for r in enrich.latest_versions(versions, "key", "valid_from", "acct").collect()] == [("k1", 2)]


def test_window_side_lists_empty_and_distinct(spark):
    clicks = spark.createDataFrame([(1, t(1)), (2, t(61))], "id int, at timestamp")
    side = spark.createDataFrame([(5, t(2)), (5, t(3)), (4, t(59))], "user int, at timestamp")
    got = {r.id: list(r.users) for r in enrich.window_side_lists(clicks, side, "at", "user", "1 hour", "users").collect()}
    assert got == {1: [4, 5], 2: []}


def test_first_known_orders_and_overwrites(spark):
    # Made-up events for the test: the same time twice, a null place first, a later different place.
    df = spark.createDataFrame(
        [(1, t(0), 0, 1, None), (1, t(1), 0, 2, "B"), (1, t(1), 0, 1, "A"), (1, t(5), 0, 3, "C"), (2, t(0), 0, 4, None)],
        "u int, at timestamp, p int, o int, place string",
    )
    got = {(r.u, r.o): r.first for r in enrich.first_known(df, "u", "place", ["at", "p", "o"], "first").collect()}
    assert got == {(1, 1): "A", (1, 2): "A", (1, 3): "A", (2, 4): None}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (10.0,), (-1.0,)], "v double")
    got = {r.bin: r.n for r in stats.histogram(df, "v", 2, 0.0, 10.0).collect()}
    assert got == {1: 1, 2: 3}
    dens = {r.bin: r.density for r in stats.histogram(df, "v", 2, 0.0, 10.0).collect()}
    assert abs(sum(d * 5.0 for d in dens.values()) - 1.0) < 1e-12


def test_quantiles_return_present_values(spark):
    df = spark.range(1, 1001).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    r = stats.quantiles_by(df, "g", "v").first()
    assert r.n == 1000 and abs(r.p50 - 500) <= 10 and abs(r.p99 - 990) <= 10
