from data_folders import sf_dir
from pyspark.sql import functions as F

from tidepool.operators import extend as X
from tidepool.plans import series as SE

SF = sf_dir("sf0.01")


def test_grouped_outlier_agrees_with_array_version(spark):
    a = {r.key: r for r in SE.trend_outlier_grouped(spark, SF).collect()}
    b = {r.key: r for r in SE.trend_outlier_next_step(spark, SF).collect()}
    assert set(a) == set(b)
    for k in a:
        assert (a[k].n, a[k].error_reason, a[k].is_outlier) == (b[k].n, b[k].error_reason, b[k].is_outlier)
        if a[k].slope is not None:
            assert abs(a[k].slope - b[k].slope) < 1e-9 and abs(a[k].deviation - b[k].deviation) < 1e-9


def test_bundles_flatten_to_input(spark):
    df = spark.read.parquet(f"{SF}/orders.parquet").select("o_orderkey", "o_totalprice").repartition(3)
    b = X.bundles(df, 700)
    rows = b.collect()
    assert all(1 <= r.n <= 700 and len(r.rows) == r.n for r in rows)
    flat = b.select(F.explode("rows").alias("r")).select("r.*")
    assert flat.exceptAll(df).count() == 0 and df.exceptAll(flat).count() == 0


def test_map_flat_map_setup_and_stamp(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id long, s string")
    doubled = df.select(X.map_values(lambda s: s * 2, "long", "id").alias("x")).collect()
    assert sorted(r.x for r in doubled) == [2, 4, 6]
    words = X.flat_map(df, lambda r: [{"id": r["id"], "w": w} for w in (r["s"] or "").split()], "id long, w string")
    assert sorted((r.id, r.w) for r in words.collect()) == [(1, "a"), (1, "b")]
    calls = X.map_with_setup(df, lambda: {"n": 0}, lambda st, b: b.assign(seen=len(b)), "id long, s string, seen long")
    assert calls.count() == 3
    step = X.compose(lambda d: d.where("id > 1"), lambda d: X.stamp_parameter(d, "run_num", 7))
    assert [(r.id, r.run_num) for r in df.transform(step).orderBy("id").collect()] == [(2, 7), (3, 7)]
