"""Statistics as Spark aggregates: histograms, quantiles, fits, outliers, ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_53 = float(1 << 53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, *identity) -> Column:
    """A uniform double in [0, 1) derived from a hash of ``seed`` and the row's identity.

    With identity columns that name a row (for example a file path and row
    index) the value depends on neither partitioning nor task order.
    Without them, Spark's ``rand(seed)`` is used.
    """
    if not identity:
        return F.rand(seed)
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in identity])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def histogram(df: DataFrame, value: str, bins: int = 10, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts and densities in ``bins`` equal-width bins over [lo, hi].

    Bin i covers [lo + (i-1)w, lo + iw); a value equal to hi goes to the
    last bin and values outside [lo, hi] are left out.  Missing bounds are
    the column's minimum and maximum (one scalar aggregate).  Every bin has
    a row, also empty ones; the per-bin counts are a partial aggregate, so
    only ``bins`` rows cross the network per task.
    """
    spark = df.sparkSession
    if lo is None or hi is None:
        mn, mx = df.agg(F.min(value), F.max(value)).first()
        lo = mn if lo is None else lo
        hi = mx if hi is None else hi
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    v = F.col(value)
    idx = F.when(v == F.lit(hi), F.lit(bins)).otherwise(
        F.least(F.floor(F.try_divide(v - F.lit(lo), F.lit(width))) + 1, F.lit(bins))
    )
    counts = (
        df.where(v.between(lo, hi))
        .groupBy(idx.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = all_bins.join(F.broadcast(counts), "bin", "left").fillna(0, ["n"])
    total = joined.agg(F.sum("n")).first()[0]
    return joined.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        F.col("n").cast("long").alias("n"),
        F.try_divide(F.col("n").cast("double"), F.lit(total * width)).alias("density"),
    )


def quantiles_by(df: DataFrame, key, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``key``.

    Uses the mergeable quantile sketch behind ``percentile_approx``; the
    rank error is at most 1/accuracy of the group's rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(qs), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def ols(df: DataFrame, target: str, features) -> tuple[list[float], float]:
    """Ordinary least squares with an intercept: coefficients [b0, b1, ...] and R².

    One distributed aggregate gathers the cross-product sums (a
    (k+1) x (k+1) matrix, independent of the row count); the small normal
    equations are solved on the Spark driver, and a second aggregate measures the
    residual and total sums of squares with the coefficients as literals.
    """
    import numpy as np

    feats = [F.col(f).cast("double") for f in features]
    terms = [F.lit(1.0)] + feats
    y = F.col(target).cast("double")
    keep = df.where(F.col(target).isNotNull())
    for f in features:
        keep = keep.where(F.col(f).isNotNull())
    k = len(terms)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(terms[i] * terms[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(terms[i] * y).alias(f"xy_{i}"))
    aggs.append(F.avg(y).alias("y_mean"))
    row = keep.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    pred = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], feats):
        pred = pred + F.lit(float(b)) * f
    y_mean = row["y_mean"]
    fit = keep.agg(
        F.sum((y - pred) * (y - pred)).alias("sse"),
        F.sum((y - F.lit(y_mean)) * (y - F.lit(y_mean))).alias("sst"),
    ).first()
    r2 = 1.0 - fit["sse"] / fit["sst"] if fit["sst"] else None
    return [float(b) for b in beta], r2
