import datetime as dt

import pytest
from data_folders import sf_dir

from tidepool.functions.payloads import attributes
from tidepool.sources.files import MissingSqlParameter, read_csv, read_lines, run_sql_file

SF = sf_dir("sf0.01")


def test_read_lines_skips_each_files_header(spark, scratch):
    for i in range(2):
        with open(f"{scratch}/f{i}.txt", "w") as fh:
            fh.write(f"header{i}\na{i}\nb{i}\n")
    lines = sorted(r.line for r in read_lines(spark, f"{scratch}/*.txt", skip_header=True).collect())
    assert lines == ["a0", "a1", "b0", "b1"]
    assert read_lines(spark, f"{scratch}/*.txt").count() == 6


def test_read_csv_with_schema_and_strict_mode(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("1,x\nNA,y\nnot_a_number,z\n")
    df = read_csv(spark, f"{scratch}/a.csv", "n INT, s STRING", null_value="NA")
    assert {(r.n, r.s) for r in df.collect() if r.s != "z"} == {(1, "x"), (None, "y")}
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/a.csv", "n INT, s STRING", null_value="NA", strict=True).collect()


def test_sql_file_binds_parameters(spark, scratch):
    spark.read.parquet(f"{SF}/purchases.parquet").createOrReplaceTempView("purchases_view")
    path = f"{scratch}/q.sql"
    with open(path, "w") as fh:
        fh.write("SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE customer_id <= :top")
    assert run_sql_file(spark, path, t="purchases_view", top=10).first().n >= 0
    with pytest.raises(MissingSqlParameter):
        run_sql_file(spark, path, t="purchases_view")
    with pytest.raises(FileNotFoundError):
        run_sql_file(spark, f"{scratch}/none.sql")


def test_attributes(spark):
    df = spark.read.parquet(f"{SF}/envelopes.parquet").where("topic = 'kv'").select(attributes("headers").alias("a"))
    row = df.first()
    assert set(row.a) == {"origin", "batch"}
