"""Least-squares fits and last-point outlier tests on array-valued series.

Each series is one row holding an evenly spaced array ``y_0..y_{n-1}`` at
``x = 0..n-1``.  All sums are array higher-order functions evaluated inside
the row, so fitting needs no explode, no shuffle and no Python; a long
series costs one task row, never one task per key.  The steps are staged as
successive columns (means, then centred sums, then residuals), which keeps
each generated expression small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(arr, f=None) -> Column:
    arr = F.col(arr) if isinstance(arr, str) else arr
    mapped = F.transform(arr, f) if f else arr
    return F.aggregate(mapped, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def indexed_points(values: Column) -> Column:
    """``values`` as an array of (x = position, y = element) structs."""
    return F.transform(values, lambda y, i: F.struct(i.cast("double").alias("x"), y.alias("y")))


def _fit_columns(df: DataFrame, pts: str) -> DataFrame:
    """Add ``_m, _mx, _my, _slope, _intercept`` for the OLS line through the points in ``pts``."""
    d = df.withColumn("_m", F.size(pts).cast("double"))
    d = d.withColumns(
        {
            "_mx": F.try_divide(_sum(pts, lambda p: p["x"]), F.col("_m")),
            "_my": F.try_divide(_sum(pts, lambda p: p["y"]), F.col("_m")),
        }
    )
    d = d.withColumns(
        {
            "_sxx": _sum(pts, lambda p: (p["x"] - F.col("_mx")) * (p["x"] - F.col("_mx"))),
            "_sxy": _sum(pts, lambda p: (p["x"] - F.col("_mx")) * (p["y"] - F.col("_my"))),
        }
    )
    d = d.withColumn("_slope", F.try_divide(F.col("_sxy"), F.col("_sxx")))
    return d.withColumn("_intercept", F.col("_my") - F.col("_slope") * F.col("_mx"))


def trend_outliers(df: DataFrame, values: str = "values", next_step: bool = True) -> DataFrame:
    """Fit a line to all points but the last and test the last against a prediction.

    Adds ``n, slope, intercept, deviation, prediction, last, is_outlier,
    error_reason``.  The prediction is at x = n (one step past the last
    point) with ``next_step``, else at x = n - 1.  ``deviation`` is the
    population standard deviation of the fit's residuals; the flag is a
    strict ``|last - prediction| > 3 * deviation``.  Series shorter than 2,
    a null array or null elements give ``error_reason`` and NULL numbers.
    Where all fitted points are equal (always so for n = 2) the line is flat
    through them and the deviation is exactly 0, free of rounding noise.
    """
    v = F.col(values)
    d = df.withColumn("n", F.coalesce(F.size(v), F.lit(0)).cast("int"))
    d = d.withColumn(
        "error_reason",
        F.when(v.isNull(), F.lit("no_values"))
        .when(F.exists(v, lambda e: e.isNull()), F.lit("null_value"))
        .when(F.col("n") < 2, F.lit("too_short")),
    )
    d = d.withColumn("_pts", indexed_points(F.slice(v, 1, F.greatest(F.col("n") - 1, F.lit(1)))))
    d = _fit_columns(d, "_pts")
    fitted = F.transform("_pts", lambda p: p["y"])
    flat = F.array_min(fitted) == F.array_max(fitted)
    d = d.withColumns(
        {
            "_b": F.when(flat, F.lit(0.0)).otherwise(F.col("_slope")),
            "_a": F.when(flat, F.try_element_at(v, F.lit(1))).otherwise(F.col("_intercept")),
        }
    )
    d = d.withColumn("_resid", F.transform("_pts", lambda p: p["y"] - (F.col("_a") + F.col("_b") * p["x"])))
    d = d.withColumn("_rmean", F.try_divide(_sum("_resid"), F.size("_resid")))
    d = d.withColumn(
        "_dev",
        F.sqrt(F.try_divide(_sum("_resid", lambda r: (r - F.col("_rmean")) * (r - F.col("_rmean"))), F.size("_resid"))),
    )
    x_pred = F.col("n") if next_step else F.col("n") - 1
    d = d.withColumns(
        {"_pred": F.col("_a") + F.col("_b") * x_pred, "_last": F.try_element_at(v, F.greatest(F.col("n"), F.lit(1)))}
    )
    ok = F.col("error_reason").isNull()
    d = d.withColumns(
        {
            "slope": F.when(ok, F.col("_b")),
            "intercept": F.when(ok, F.col("_a")),
            "deviation": F.when(ok, F.col("_dev")),
            "prediction": F.when(ok, F.col("_pred")),
            "last": F.when(ok, F.col("_last")),
            "is_outlier": F.when(ok, F.abs(F.col("_last") - F.col("_pred")) > F.lit(3.0) * F.col("_dev")),
        }
    )
    return d.drop(*[c for c in d.columns if c.startswith("_")])


def linear_fits(df: DataFrame, values: str = "values") -> DataFrame:
    """OLS of y on position x, null elements left out with their x.

    Adds ``m`` (points kept), ``slope``, ``intercept`` and ``r2``; NULLs
    when fewer than 2 points are kept; ``r2`` is NULL when all kept y are
    equal.
    """
    pts = F.filter(indexed_points(F.coalesce(F.col(values), F.array().cast("array<double>"))), lambda p: p["y"].isNotNull())
    d = _fit_columns(df.withColumn("_pts", pts), "_pts")
    d = d.withColumn("_ys", F.transform("_pts", lambda p: p["y"]))
    d = d.withColumns(
        {
            "_sse": _sum("_pts", lambda p: F.pow(p["y"] - (F.col("_intercept") + F.col("_slope") * p["x"]), 2)),
            "_sst": _sum("_ys", lambda y: (y - F.col("_my")) * (y - F.col("_my"))),
        }
    )
    enough = F.col("_m") >= 2
    constant = F.array_max("_ys") == F.array_min("_ys")
    d = d.withColumns(
        {
            "m": F.col("_m").cast("int"),
            "slope": F.when(enough, F.col("_slope")),
            "intercept": F.when(enough, F.col("_intercept")),
            "r2": F.when(enough & ~constant, F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))),
        }
    )
    return d.drop(*[c for c in d.columns if c.startswith("_")])
