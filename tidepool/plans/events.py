"""Jobs over the ``user_events`` topic: enrichment, routing, dead letters, sessions.

Every job reads distinct records of the topic from landed envelopes and
decodes the JSON payload with built-in expressions (see
``tidepool.sources.envelopes.decode_user_events``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import enrich
from tidepool.operators.quality import route_by_tag, write_by_tag
from tidepool.session import run_folder
from tidepool.sources import envelopes as E
from tidepool.sources.tables import read_back, read_table

ROUTE_TAGS = ["play", "pause", "seek", "stop", "signup", "click"]


def api_key_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """API-key versions with exact repeated rows collapsed."""
    return read_table(spark, sf_dir, "api_keys", "api_key", "account_id", "plan", "valid_from").distinct()


def user_events_api_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events with the account and plan of their key's newest version; unknown keys dropped."""
    events = E.user_events(spark, sf_dir)
    latest = enrich.latest_versions(api_key_versions(spark, sf_dir), "api_key", "valid_from", "account_id", "plan")
    out = enrich.join_checked(events.where(F.col("api_key").isNotNull()), latest, "api_key", "inner")
    return out.select("partition", "offset", "user_id", "event_time", "api_key", "account_id", "plan")


def refreshing_side_join_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch form: events with the key version in effect at their event time (NULLs when none)."""
    events = E.user_events(spark, sf_dir)
    out = enrich.as_of_lookup(
        events, api_key_versions(spark, sf_dir), "api_key", "event_time", "valid_from", "account_id", "plan"
    )
    return out.select("partition", "offset", "user_id", "event_time", "api_key", "account_id", "plan", "valid_from")


def user_events_refreshing_side_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user-event stream enriched with key versions, re-reading the key table every micro-batch."""
    from tidepool.session import use_utc
    from tidepool.sources.tables import table_path, table_stream_path
    from tidepool.streaming.jobs import refreshing_side_join

    use_utc(spark)
    folder = run_folder(spark, "refreshing_side_join")
    refreshing_side_join(spark, table_stream_path(sf_dir, "envelopes"), table_path(sf_dir, "api_keys"), folder)
    return spark.read.parquet(f"{folder}/out").select(
        "partition", "offset", "user_id", "event_time", "api_key", "account_id", "plan", "valid_from"
    )


def user_events_side_list_join(spark: SparkSession, sf_dir: str, window: str = "1 hour") -> DataFrame:
    """Each click with the sorted distinct users who signed up in the same window."""
    events = E.user_events(spark, sf_dir)
    clicks = events.where(F.col("type") == "click")
    signups = events.where(F.col("type") == "signup")
    out = enrich.window_side_lists(clicks, signups, "event_time", "user_id", window, "signup_users")
    return out.select("partition", "offset", "user_id", "event_time", "window_start", "signup_users")


def user_events_fill_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each event with its user's first known place (by event time, partition, offset)."""
    events = E.user_events(spark, sf_dir)
    out = enrich.first_known(events, "user_id", "place", ["event_time", "partition", "offset"], "place_filled")
    return out.select("partition", "offset", "user_id", "event_time", "place", "place_filled")


def classify_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct record as one row: typed fields, or a reject reason and minute window."""
    recs = E.read_topics(spark, sf_dir, "user_events", "value", "timestamp")
    dec = E.decode_user_events(recs)
    return dec.select(
        "partition",
        "offset",
        "user_id",
        "event_time",
        "api_key",
        "type",
        "name",
        "place",
        F.col("decode_error").alias("reject_reason"),
        F.when(F.col("decode_error").isNotNull(), F.date_trunc("minute", "timestamp")).alias("reject_window"),
    )


def load_with_rejects(classified: DataFrame, events_folder: str, rejects_folder: str, table: str = "user_events") -> None:
    """Append valid rows to the events folder and rejects (reason, table, window) to the reject folder.

    Rejected rows are written once and never retried.
    """
    valid = classified.where(F.col("reject_reason").isNull()).drop("reject_reason", "reject_window")
    valid.write.mode("append").parquet(events_folder)
    rejects = classified.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "reject_reason", F.lit(table).alias("table_name"), "reject_window"
    )
    rejects.write.mode("append").parquet(rejects_folder)


def user_events_load_with_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = run_folder(spark, "user_events_load")
    # Decoded once; both outputs are written from the stored rows.
    decoded = classify_user_events(spark, sf_dir)
    decoded.write.parquet(f"{folder}/classified")
    classified = read_back(decoded, f"{folder}/classified")
    load_with_rejects(classified, f"{folder}/events", f"{folder}/rejects")
    valid = spark.read.parquet(f"{folder}/events").select(
        "*", F.lit(None).cast("string").alias("reject_reason"), F.lit(None).cast("timestamp").alias("reject_window")
    )
    rejected = spark.read.parquet(f"{folder}/rejects")
    rejected = rejected.select(
        "partition", "offset",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("user_id", "bigint"), ("event_time", "timestamp"), ("api_key", "string"),
            ("type", "string"), ("name", "string"), ("place", "string")]],
        "reject_reason", "reject_window",
    )
    return valid.unionByName(rejected)


def cogroup_viewer_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per id: ascending bytes of its viewing rows and ascending types of its events."""
    viewing = read_table(spark, sf_dir, "viewing", "id", "bytes")
    vb = viewing.groupBy("id").agg(F.sort_array(F.collect_list("bytes")).alias("viewing_bytes"))
    events = E.user_events(spark, sf_dir).select(F.col("user_id").alias("id"), "type")
    et = events.groupBy("id").agg(F.sort_array(F.collect_list("type")).alias("event_types"))
    out = vb.join(et, "id", "full")
    return out.select(
        "id",
        F.coalesce("viewing_bytes", F.array().cast("array<bigint>")).alias("viewing_bytes"),
        F.coalesce("event_types", F.array().cast("array<string>")).alias("event_types"),
    )


def user_events_route_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each event by type (one of the known types, else ``other``) and write one folder per tag."""
    events = E.user_events(spark, sf_dir)
    tagged = route_by_tag(events, "type", ROUTE_TAGS).select("partition", "offset", "user_id", "tag")
    folder = run_folder(spark, "user_events_by_tag")
    write_by_tag(tagged, folder)
    return read_back(tagged, folder)


def dead_letter_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key lookup with a dead-letter output: ok rows carry the account, misses the reason and input."""
    events = E.user_events(spark, sf_dir)
    latest = enrich.latest_versions(api_key_versions(spark, sf_dir), "api_key", "valid_from", "account_id")
    j = enrich.join_checked(events, latest, "api_key", "left")
    hit = F.col("account_id").isNotNull()
    out = j.select(
        "partition",
        "offset",
        F.when(hit, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "account_id",
        F.when(~hit, F.lit("unknown_api_key")).alias("error_reason"),
        F.when(~hit, F.col("value_text")).alias("input"),
    )
    folder = run_folder(spark, "dead_letter_split")
    write_by_tag(out, folder, "status")
    return read_back(out, folder)


def multi_stage_dead_letter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode, key lookup and viewer lookup; failures of every step merged into one dead letter."""
    recs = E.read_topics(spark, sf_dir, "user_events", "value")
    dec = E.decode_user_events(recs)
    keys = api_key_versions(spark, sf_dir)
    latest = enrich.latest_versions(keys, "api_key", "valid_from", "account_id")
    viewers = read_table(spark, sf_dir, "viewing", "id").distinct().select(
        F.col("id").alias("user_id"), F.lit(True).alias("_viewer")
    )
    j = enrich.join_checked(dec, latest, "api_key", "left")
    j = j.join(viewers, "user_id", "left")
    step = (
        F.when(~F.col("decoded"), F.lit("decode"))
        .when(F.col("account_id").isNull(), F.lit("api_key"))
        .when(F.col("_viewer").isNull(), F.lit("viewer"))
    )
    staged = j.withColumn("step", step).where(F.col("step").isNotNull() | F.col("type").isNotNull())
    out = staged.select(
        "partition",
        "offset",
        F.when(F.col("step").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "step",
        F.when(F.col("step").isNull(), F.col("account_id")).alias("account_id"),
        F.when(F.col("step").isNotNull(), F.col("value_text")).alias("input"),
    )
    folder = run_folder(spark, "multi_stage_dead_letter")
    write_by_tag(out, folder, "status")
    return read_back(out, folder)


def user_event_sessions(spark: SparkSession, sf_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's events grouped into sessions that close after ``gap`` of inactivity (half-open)."""
    from tidepool.operators.windows import gap_sessions

    events = E.user_events(spark, sf_dir)
    return gap_sessions(events, "user_id", "event_time", gap, "type", "types").select(
        "user_id", "session_start", "session_end", "n", "types"
    )
