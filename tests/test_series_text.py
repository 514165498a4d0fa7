import math

import pyarrow.parquet as pq
import pytest
from data_folders import sf_dir
from oracle import assert_same, duck

from tidepool.operators import series, stats
from tidepool.plans import series as SE
from tidepool.plans import text as TX

SF = sf_dir("sf0.01")

# Two example series of 30 evenly spaced points each; the last point of the second one is a late spike.
DEPT1 = [2.3, 4.3, 5.6, 7.6, 7.4, 11.9, 10.9, 15.6, 19.7, 21.2, 23.4, 26.3, 25.7, 30.1, 29.9,
         33.4, 34.8, 36.6, 38.6, 41.1, 41.0, 45.7, 47.5, 48.9, 48.1, 54.3, 57.8, 59.2, 60.1, 61.4]
DEPT3 = [1.4, 4.7, 7.9, 9.2, 11.7, 14.2, 15.4, 16.7, 20.2, 20.2, 25.6, 27.9, 28.6, 32.1, 36.2,
         35.7, 37.8, 42.0, 44.6, 45.6, 48.7, 51.1, 53.0, 54.3, 58.0, 59.1, 62.7, 63.2, 65.3, 73.0]


def series_df(spark, rows):
    return spark.createDataFrame(rows, "key string, values array<double>")


def test_fit_on_all_but_last_point_against_numpy(spark):
    import numpy as np

    df = series_df(spark, [("dept1", DEPT1), ("dept3", DEPT3)])
    out = {r.key: r for r in series.trend_outliers(df, "values", True).collect()}
    for key, ys in (("dept1", DEPT1), ("dept3", DEPT3)):
        x = np.arange(len(ys) - 1)
        b, a = np.polyfit(x, ys[:-1], 1)
        dev = np.std(np.array(ys[:-1]) - (a + b * x))
        assert out[key].slope == pytest.approx(b)
        assert out[key].intercept == pytest.approx(a)
        assert out[key].deviation == pytest.approx(dev)
        assert out[key].prediction == pytest.approx(a + b * len(ys))


def test_golden_fits(spark):
    df = series_df(spark, [("dept1", DEPT1), ("dept3", DEPT3), ("test", DEPT3[:-1] + [83.0])])
    nxt = {r.key: r for r in series.trend_outliers(df, "values", True).collect()}
    own = {r.key: r for r in series.trend_outliers(df, "values", False).collect()}
    assert (nxt["dept1"].slope, nxt["dept1"].intercept, nxt["dept1"].deviation) == pytest.approx((2.0921, 1.3655, 1.3509), abs=1e-4)
    assert nxt["dept1"].prediction == pytest.approx(64.1291, abs=1e-4) and nxt["dept1"].is_outlier is False
    assert (nxt["dept3"].slope, nxt["dept3"].intercept, nxt["dept3"].deviation) == pytest.approx((2.2982, 2.0697, 0.9528), abs=1e-4)
    assert nxt["dept3"].prediction == pytest.approx(71.0165, abs=1e-4)
    assert own["dept3"].prediction == pytest.approx(68.7182, abs=1e-4)
    assert nxt["test"].is_outlier is True and own["test"].is_outlier is True


def test_next_step_and_last_point_disagree_on_a_late_spike(spark):
    df = series_df(spark, [("dept3", DEPT3)])
    nxt = series.trend_outliers(df, "values", True).first()
    own = series.trend_outliers(df, "values", False).first()
    assert nxt.is_outlier is False
    assert own.is_outlier is True


def test_outlier_error_reasons_and_short_series(spark):
    # Made-up series for the test: null array, null element, too short, two points, constant.
    df = series_df(spark, [("none", None), ("hole", [1.0, None, 3.0]), ("one", [5.0]),
                           ("two", [1.0, 4.0]), ("flat", [2.0, 2.0, 2.0, 2.5]), ("empty", [])])
    out = {r.key: r for r in series.trend_outliers(df, "values", True).collect()}
    assert out["none"].error_reason == "no_values" and out["none"].n == 0
    assert out["hole"].error_reason == "null_value" and out["hole"].is_outlier is None
    assert out["one"].error_reason == "too_short"
    assert out["empty"].error_reason == "too_short"
    assert out["two"].slope == 0.0 and out["two"].intercept == 1.0 and out["two"].deviation == 0.0
    assert out["two"].is_outlier is True
    assert out["flat"].deviation == 0.0 and out["flat"].is_outlier is True


def test_linear_fit_exact_line_and_gaps(spark):
    df = series_df(spark, [("line", [0.0, 2.0, 4.0, 6.0]), ("gap", [1.0, None, 5.0]), ("const", [3.0, 3.0]), ("single", [None, 1.0])])
    out = {r.key: r for r in series.linear_fits(df, "values").collect()}
    assert out["line"].slope == pytest.approx(2.0) and out["line"].intercept == pytest.approx(0.0) and out["line"].r2 == pytest.approx(1.0)
    assert out["gap"].m == 2 and out["gap"].slope == pytest.approx(2.0)
    assert out["const"].r2 is None and out["const"].slope == pytest.approx(0.0)
    assert out["single"].m == 1 and out["single"].slope is None


def test_linear_fit_reference_sql(spark):
    assert_same(SE.linear_fit_per_key(spark, SF), duck(SF), SE.LINEAR_FIT_SQL)


def test_two_feature_least_squares(spark):
    rows = [(1.0, 1.0, 1 + 2 * 1 + 3.0), (1.0, 2.0, 1 + 4 + 3.0), (2.0, 2.0, 2 + 4 + 3.0), (2.0, 3.0, 2 + 6 + 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    beta, r2 = stats.ols(df, "y", ["a", "b"])
    assert beta == pytest.approx([3.0, 1.0, 2.0])
    assert beta[0] + 3 * beta[1] + 5 * beta[2] == pytest.approx(16.0)
    assert r2 == pytest.approx(1.0)


def test_multi_linear_fit_matches_numpy(spark):
    import numpy as np

    t = pq.read_table(f"{SF}/lineitem.parquet", columns=["l_extendedprice", "l_quantity", "l_discount"]).to_pandas().dropna()
    X = np.column_stack([np.ones(len(t)), t.l_quantity, t.l_discount])
    want = np.linalg.lstsq(X, t.l_extendedprice, rcond=None)[0]
    got = {r.term: r.coefficient for r in SE.multi_linear_fit(spark, SF).collect()}
    assert [got["intercept"], got["l_quantity"], got["l_discount"]] == pytest.approx(list(want), rel=1e-6)


def test_housing_ratio_golden(spark):
    lines = [
        (0, "-122.05,37.37,27,3885,661,1537,606,6.6085,344700"),
        (1, "-118.30,34.26,43,1510,55.55,809,277,3.599,74.30"),
        (2, "-118.30,34.26,43,1510,56.55,809,277,3.599,75.30"),
        (3, "-122.05,37.37,27,3885,681,1537,606,6.6085,364700,NEAR"),
        (4, "longitude,latitude,age,rooms,bedrooms,population,households,income,value"),
        (5, "a, b, c, d, NaN, f, g, h, 10"),
        (6, "a,b,c"),
    ]
    df = spark.createDataFrame(lines, "ordinal bigint, line string")
    got = {r.bucket: r.total for r in TX.ratio_buckets(df).collect()}
    assert got[1] == pytest.approx(10570.185786231425)
    assert got[2] == pytest.approx(13.375337533753376)
    assert got[3] == pytest.approx(13.315649867374006)


def test_housing_ratio_reference_sql(spark):
    assert_same(TX.housing_ratio_buckets(spark, SF), duck(SF), TX.HOUSING_RATIO_SQL)


def test_csv_fields(spark):
    from tidepool.functions.text import csv_fields

    # Made-up lines for the test: quotes with commas, doubled quotes, spaces after commas, empties.
    df = spark.createDataFrame([('a,b,"foo,bar"',), (' x, "q ""y"" z",,  w ',), ("",), ("1,2,3,4,5,6",)], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got[0] == ["a", "b", "foo,bar"]
    assert got[1] == ["x", 'q "y" z', "", "w "]
    assert got[2] == []
    assert len(got[3]) == 6


def test_word_count_brute_force(spark):
    import collections

    import regex

    docs = pq.read_table(f"{SF}/documents.parquet", columns=["text"]).column("text").to_pylist()
    want = collections.Counter(w for d in docs if d for w in regex.findall(r"[\p{L}\p{N}_']+", d))
    got = {r.word: (r["count"], r.line) for r in TX.count_words(spark.read.parquet(f"{SF}/documents.parquet")).collect()}
    assert {w: c for w, (c, _) in got.items()} == dict(want)
    assert all(line == f"{w}: {c}" for w, (c, line) in got.items())


def test_embedding_chunks_round_trip(spark):
    out = TX.embedding_chunks(spark, SF, 50).collect()
    vecs = {r["vec_id"]: r["embedding"] for r in pq.read_table(f"{SF}/embeddings.parquet").to_pylist()}
    rebuilt = {}
    for r in sorted(out, key=lambda r: (r.vec_id, r.chunk_index)):
        assert 1 <= len(r.chunk) <= 50
        rebuilt.setdefault(r.vec_id, []).extend(r.chunk)
    for k, v in vecs.items():
        if v:
            assert [None if x is None else pytest.approx(x) for x in rebuilt[k]] == [None if x is None else pytest.approx(x) for x in v]
        else:
            assert k not in rebuilt
    assert_same(TX.embedding_chunks(spark, SF), duck(SF), TX.EMBEDDING_CHUNKS_SQL)


def test_trend_outlier_odd_rows(spark):
    out = SE.trend_outlier_next_step(spark, sf_dir("odd")).collect()
    for r in out:
        if r.error_reason is None:
            assert r.n >= 2 and r.deviation is not None and not math.isnan(r.deviation)
        else:
            assert r.slope is None and r.is_outlier is None
