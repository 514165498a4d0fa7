"""Every new value of a growing series judged against the trend before it.

A line fit needs only sums over the points, so each series keeps those: its
values are read once, when they come, and never again.  Sums are taken over
differences from the series' first value, which keeps them precise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sinks.loads import LoadLogs, latest

#: Points so far, first value, sums of the differences y, of x * y and of y * y, largest size, values that are no number.
SUMS_SCHEMA = "key string, n long, first double, y double, xy double, yy double, size double, broken long"
JUDGED_SCHEMA = "key string, position int, value double, deviation double, prediction double, is_outlier boolean"
#: Deviations below this share of the largest value are rounding errors.
ROUNDING = 1e-6


class TrendStore:
    """Judged values of growing series, and the sums of each series, in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.logs = LoadLogs(spark, folder, {"sums": SUMS_SCHEMA, "judged": JUDGED_SCHEMA, "loads": "ahead double"})

    def create(self) -> TrendStore:
        """Lay out a new, empty store."""
        self.logs.create()
        return self

    def load(self, series: DataFrame, ahead: float = 1.0) -> None:
        """Add the ``values`` that each ``key`` of ``series`` has gained and judge them.

        Each value is compared with the line through all values before it,
        read ``ahead`` steps past the value's own position, and is an outlier
        when it strays more than three standard deviations of that fit.
        Nothing is said of a series' first value, nor from a null or a value
        that is not finite on.
        """
        load = self.logs.new_load()
        sums = latest(self.logs.read_finished("sums"), "key")
        gained = series.where(F.size("values") > 0).select("key", "values").join(sums, "key", "left").select(
            "key", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("first", F.get("values", F.lit(0))).alias("first"),
            *(F.coalesce(c, F.lit(0)).alias(f"old_{c}") for c in ("y", "xy", "yy", "size", "broken")),
            F.posexplode("values").alias("place", "value"),
        )
        sound = F.coalesce(F.abs("value") < float("inf"), F.lit(False)) & ~F.isnan("value")
        # A series that starts without a number is broken from then on; its sums do not matter.
        y = F.when(sound, F.col("value") - F.coalesce(F.nanvl("first", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
        points = gained.withColumns({"position": F.col("n") + F.col("place"), "dy": y, "sound": sound})
        new = {
            "y": F.sum("dy"), "xy": F.sum(F.col("position") * F.col("dy")), "yy": F.sum(F.col("dy") * F.col("dy")),
            "size": F.max(F.when(F.col("sound"), F.abs("value"))), "broken": F.sum((~F.col("sound")).cast("long")),
        }

        def total(name: str, part):
            """A sum with what the series had before."""
            part = F.coalesce(part, F.lit(0))
            return F.greatest(f"old_{name}", part) if name == "size" else F.col(f"old_{name}") + part

        order = Window.partitionBy("key").orderBy("place")
        before, through = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
        judged = points.withColumns(
            {f"all_{c}": total(c, new[c].over(before if c in ("y", "xy", "yy") else through)) for c in new}
        ).where("position > 0")
        self.logs.append("judged", load, _judge(judged, ahead))
        old = [F.first(f"old_{c}").alias(f"old_{c}") for c in new]
        grown = points.groupBy("key").agg(
            (F.max("position") + 1).alias("n"), F.first("first").alias("first"), *old, *(value.alias(f"new_{c}") for c, value in new.items())
        )
        self.logs.append("sums", load, grown.select("key", "n", "first", *(total(c, F.col(f"new_{c}")).alias(c) for c in new)))
        self.logs.finish(load, ahead=float(ahead))

    def judged(self) -> DataFrame:
        """All judged values."""
        return self.logs.read_finished("judged").drop("load")


def _judge(points: DataFrame, ahead: float) -> DataFrame:
    """Fit the ``position`` points before each value by their sums, at x = 0, 1, ..., and compare."""
    m = F.col("position").cast("double")
    middle, spread = (m - 1) / 2, m * (m * m - 1) / 12
    fitted = points.withColumns({"sxy": F.col("all_xy") - middle * F.col("all_y"), "syy": F.col("all_yy") - F.col("all_y") * F.col("all_y") / m})
    slope = F.when(F.col("position") > 1, F.try_divide("sxy", spread)).otherwise(0.0)
    fitted = fitted.withColumn("slope", slope).withColumns({
        "deviation": F.sqrt(F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy")) / m),
        "prediction": F.col("first") + F.col("all_y") / m + F.col("slope") * (m + ahead - middle),
    })
    noise, known = F.col("all_size") * ROUNDING, F.col("all_broken") == 0
    given = {c: F.when(known, F.when(F.abs(c) < noise, 0.0).otherwise(F.col(c))).alias(c) for c in ("deviation", "prediction")}
    strays = F.abs(F.col("value") - F.col("prediction")) > 3 * F.col("deviation") + noise
    return fitted.select("key", F.col("position").cast("int"), "value", *given.values(), F.when(known, strays).alias("is_outlier"))


#: Every value of the table ``dept_series`` judged one step ahead.
JUDGED_VALUES_SQL = """
WITH v AS (SELECT key, unnest(values) AS value, generate_subscripts(values, 1) - 1 AS x FROM dept_series),
f AS (
  SELECT *, regr_slope(value, x) OVER w AS slope, avg(value) OVER w AS mean, avg(x) OVER w AS middle,
         regr_syy(value, x) OVER w AS syy, regr_sxy(value, x) OVER w AS sxy,
         max(abs(value)) OVER (PARTITION BY key ORDER BY x) * 1e-6 AS noise,
         count(*) FILTER (value IS NULL OR NOT isfinite(value)) OVER (PARTITION BY key ORDER BY x) = 0 AS known
  FROM v WINDOW w AS (PARTITION BY key ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
p AS (
  SELECT *, mean + CASE WHEN x = 1 THEN 0 ELSE slope * (x + 1 - middle) END AS prediction,
         CASE WHEN x = 1 THEN 0 ELSE sqrt(greatest(0, syy - slope * sxy) / x) END AS deviation
  FROM f WHERE x >= 1
)
SELECT key, CAST(x AS INTEGER) AS position, value,
       CASE WHEN known THEN CASE WHEN deviation < noise THEN 0 ELSE deviation END END AS deviation,
       CASE WHEN known THEN CASE WHEN abs(prediction) < noise THEN 0 ELSE prediction END END AS prediction,
       CASE WHEN known THEN abs(value - prediction) > 3 * deviation + noise END AS is_outlier
FROM p
"""
