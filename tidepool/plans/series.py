"""Jobs over evenly spaced series and numeric columns: trends, outliers and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import series, stats
from tidepool.sources.tables import read_table

TREND_COLUMNS = ["n", "slope", "intercept", "deviation", "prediction", "last", "is_outlier", "error_reason"]


def trend_outliers(df: DataFrame, next_step: bool = True) -> DataFrame:
    return series.trend_outliers(df, "values", next_step).select("key", *TREND_COLUMNS)


def trend_outlier_next_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each series' last point against the line's prediction one step past it."""
    return trend_outliers(read_table(spark, sf_dir, "dept_series", "key", "values"), next_step=True)


def trend_outlier_last_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each series' last point against the line's prediction at its own position."""
    return trend_outliers(read_table(spark, sf_dir, "dept_series", "key", "values"), next_step=False)


def linear_fit_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_table(spark, sf_dir, "dept_series", "key", "values")
    return series.linear_fits(df, "values").select("key", "m", "slope", "intercept", "r2")


def multi_linear_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line price on quantity and discount with an intercept: one row per term, with R²."""
    df = read_table(spark, sf_dir, "lineitem", "l_extendedprice", "l_quantity", "l_discount")
    features = ["l_quantity", "l_discount"]
    beta, r2 = stats.ols(df, "l_extendedprice", features)
    rows = [(t, b, r2) for t, b in zip(["intercept", *features], beta)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


LINEAR_FIT_SQL = """
WITH p AS (
  SELECT key, CAST(i - 1 AS DOUBLE) AS x, v AS y
  FROM (SELECT key, unnest("values") AS v, generate_subscripts("values", 1) AS i FROM dept_series)
  WHERE v IS NOT NULL
),
s AS (SELECT key, count(*) AS m, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             min(y) AS lo, max(y) AS hi, regr_r2(y, x) AS r2 FROM p GROUP BY key)
SELECT d.key, CAST(coalesce(s.m, 0) AS INTEGER) AS m,
       CASE WHEN s.m >= 2 THEN s.slope END AS slope,
       CASE WHEN s.m >= 2 THEN s.intercept END AS intercept,
       CASE WHEN s.m >= 2 AND s.lo <> s.hi THEN s.r2 END AS r2
FROM dept_series d LEFT JOIN s ON s.key = d.key
"""


def _outlier_of_group(pdf):
    """Trend outlier of one series given as rows (key, pos, y), computed with numpy."""
    import numpy as np
    import pandas as pd

    key = pdf["key"].iloc[0]
    rows = pdf.dropna(subset=["pos"]).sort_values("pos")
    ys = rows["y"].tolist()
    n = len(ys)
    out = {"key": key, "n": n, "slope": None, "intercept": None, "deviation": None,
           "prediction": None, "last": None, "is_outlier": None, "error_reason": None}
    if not bool(pdf["has_values"].iloc[0]):
        out.update(n=0, error_reason="no_values")
    elif any(pd.isna(y) for y in ys):
        out["error_reason"] = "null_value"
    elif n < 2:
        out["error_reason"] = "too_short"
    else:
        train = np.array(ys[:-1], dtype=float)
        if (train == train[0]).all():
            slope, intercept = 0.0, float(train[0])
        else:
            x = np.arange(n - 1, dtype=float)
            xm, ym = x.mean(), train.mean()
            slope = float(((x - xm) * (train - ym)).sum() / ((x - xm) ** 2).sum())
            intercept = float(ym - slope * xm)
        resid = train - (intercept + slope * np.arange(n - 1))
        deviation = float(np.sqrt(((resid - resid.mean()) ** 2).mean()))
        prediction = intercept + slope * n
        last = float(ys[-1])
        out.update(slope=slope, intercept=intercept, deviation=deviation, prediction=prediction,
                   last=last, is_outlier=bool(abs(last - prediction) > 3 * deviation))
    return pd.DataFrame([out])


TREND_SCHEMA = (
    "key string, n int, slope double, intercept double, deviation double, prediction double, "
    "last double, is_outlier boolean, error_reason string"
)


def trend_outlier_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The next-step outlier test as user code on each series' rows (grouped map), for cross-checking.

    Series arrive as long rows (key, position, value); each key's rows are
    handed to numpy once.  The result agrees with ``trend_outlier_next_step``.
    """
    from pyspark.sql import functions as F

    from tidepool.operators.extend import per_key

    df = read_table(spark, sf_dir, "dept_series", "key", "values")
    long = df.select(
        "key", F.col("values").isNotNull().alias("has_values"), F.posexplode_outer("values").alias("pos", "y")
    )
    return per_key(long, "key", _outlier_of_group, TREND_SCHEMA)
