"""Reports for planning: viewer peaks, attribution, lateness, plan usage and ad periods."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import payloads as P
from tidepool.operators import enrich
from tidepool.operators.windows import running_max
from tidepool.session import use_utc
from tidepool.sources import envelopes as E
from tidepool.sources.files import run_sql_file
from tidepool.sources.tables import read_table

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")
MINUTE_US, HOUR_US = 60_000_000, 3_600_000_000


def concurrency_peaks(viewing: DataFrame) -> DataFrame:
    """Most viewers watching a show at one instant, for each minute in which anyone does.

    A viewer's rows of a show are merged first, so that each viewer counts
    once.  Changes in the number of viewers are then summed within each (show,
    minute), starting from the viewers that earlier minutes left over.
    """
    rows = viewing.where("end_time > start_time").select(
        F.lower(F.trim("show_name")).alias("show"), "id",
        F.unix_micros(F.col("start_time").cast("timestamp")).alias("start"),
        F.unix_micros(F.col("end_time").cast("timestamp")).alias("stop"),
    )
    of_viewer = Window.partitionBy("show", "id").orderBy("start", "stop")
    reached = F.max("stop").over(of_viewer.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        rows.withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)))
        .withColumn("run", F.count_if("fresh").over(of_viewer.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("show", "id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    changes = (
        merged.select("show", F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
        )))
        .groupBy("show", "at").agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("at") / MINUTE_US))
    )
    so_far = Window.partitionBy("show", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = changes.withColumn("level", F.sum("change").over(so_far)).groupBy("show", "minute").agg(
        F.max("level").alias("rise"), F.sum("change").alias("net"),
        # Viewers left over count unless the number changes at the very start of the minute.
        (F.min("at") > F.col("minute") * MINUTE_US).alias("starts_quiet"),
    )
    of_show = Window.partitionBy("show").orderBy("minute")
    left_over = F.coalesce(F.sum("net").over(of_show.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = minutes.withColumn("left", left_over).withColumn("next", F.lead("minute").over(of_show))
    changing = levels.select(
        "show", "minute", (F.col("left") + F.when(F.col("starts_quiet"), F.greatest("rise", F.lit(0))).otherwise(F.col("rise"))).alias("peak")
    )
    steady = levels.where("left + net > 0 and next > minute + 1").select(
        "show", F.explode(F.sequence(F.col("minute") + 1, F.col("next") - 1)).alias("minute"), (F.col("left") + F.col("net")).alias("peak")
    )
    return changing.unionByName(steady).where("peak > 0").select(
        "show", F.timestamp_micros(F.col("minute") * MINUTE_US).cast("timestamp_ntz").alias("minute"), F.col("peak").cast("long").alias("peak_viewers")
    )


def viewing_concurrency_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak viewers per show and minute, for capacity planning."""
    return concurrency_peaks(read_table(spark, base_dir, "viewing", "id", "start_time", "end_time", "show_name"))


def user_events_last_show(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute each user event to the show its viewer was watching or had last started."""
    events = E.user_events(spark, base_dir).select(
        F.col("user_id").alias("id"), F.unix_micros("event_time").alias("at"), F.struct("partition", "offset", "event_time").alias("event")
    )
    viewing = read_table(spark, base_dir, "viewing", "id", "start_time", "end_time", "show_name").where("end_time >= start_time")
    # One row per viewer and start: the longest, then the first name.
    started = viewing.groupBy("id", "start_time", "end_time").agg(F.min("show_name").alias("show_name")).groupBy("id", "start_time").agg(
        F.max_by(F.struct("start_time", "end_time", "show_name"), "end_time").alias("show")
    ).select("id", F.unix_micros(F.col("start_time").cast("timestamp")).alias("at"), "show")
    timeline = events.unionByName(started, allowMissingColumns=True)
    last = running_max(timeline, ["id"], "at", "show", "last", HOUR_US)
    return last.where("event is not null").select(
        "event.partition", "event.offset", F.col("id").alias("user_id"), "event.event_time", "last.show_name",
        F.col("last.start_time").cast("timestamp").alias("started_at"),
        (F.col("event.event_time") < F.col("last.end_time").cast("timestamp")).alias("watching"),
    )


def topic_lateness_report(spark: SparkSession, base_dir: str, delays=(60, 240)) -> DataFrame:
    """How many messages per topic a watermark delay (seconds) would find too late."""
    records = P.with_json_object(E.read_topics_all(spark, base_dir, "value", "timestamp"), "json", P.utf8_text("value"))
    timed = records.select(
        "topic", F.unix_micros("timestamp").alias("arrived"),
        F.unix_micros(P.parse_event_time(P.json_string("json", "$.timestamp"))).alias("happened"),
    ).where("happened is not null")
    seen = running_max(timed, ["topic"], "arrived", "happened", "newest", HOUR_US, before=1)
    late = F.greatest(F.coalesce(F.col("newest") - F.col("happened"), F.lit(0)), F.lit(0))
    counts = seen.withColumn("late", late).groupBy("topic").agg(
        F.count("*").alias("records"), F.max("late").alias("latest"),
        F.array(*(F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.count_if(F.col("late") > d * 1_000_000).alias("late_records")) for d in delays)).alias("by_delay"),
    )
    return counts.select("topic", "records", "latest", F.inline("by_delay")).select(
        "topic", "delay_seconds", "records", "late_records", (F.col("latest") / 1_000_000).alias("max_lateness")
    )


def plan_usage_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of user events per API key of each plan, as a ratio to the free plan."""
    versions = read_table(spark, base_dir, "api_keys", "api_key", "plan", "valid_from").distinct()
    keys = enrich.latest_versions(versions, "api_key", "valid_from", "plan")
    used = E.user_events(spark, base_dir).groupBy("api_key").agg(F.count("*").alias("used"))
    plans = keys.join(used, "api_key", "left").groupBy("plan").agg(
        F.count("*").alias("keys"), F.coalesce(F.sum("used"), F.lit(0)).alias("events")
    ).withColumn("mean_events", F.col("events") / F.col("keys"))
    free = F.max(F.when(F.col("plan") == "free", F.col("mean_events"))).over(Window.partitionBy())
    return plans.withColumn("ratio_to_free", F.try_divide("mean_events", free))


def ad_period_comparison(
    spark: SparkSession, base_dir: str, from_date: dt.date = dt.date(2024, 8, 15), to_date: dt.date = dt.date(2024, 8, 28)
) -> DataFrame:
    """Run the stored period report over the ad table with typed parameters."""
    use_utc(spark)
    view = f"ads_{uuid.uuid4().hex}"
    read_table(spark, base_dir, "ad_rows", "order_id", "date", "amt").createOrReplaceTempView(view)
    return run_sql_file(spark, os.path.join(SQL_FOLDER, "ad_period_comparison.sql"), ads=view, from_date=from_date, to_date=to_date)
