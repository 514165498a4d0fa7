"""Requests watched against a deadline: done, failed or unanswered.

A request and its answers come from two streams.  They are joined within the
time that a request may take, so Spark forgets a request once both streams
have passed its deadline, and an unanswered one comes out at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import payloads as P
from tidepool.streaming import runner as R

OUTCOME_SCHEMA = "event_id string, requested_at timestamp, outcome string, answered_at timestamp"


def request_outcomes(envelopes: DataFrame, statuses: DataFrame, limit: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """One row per request of topic ``requests`` with its outcome, for streams and tables alike.

    ``statuses`` (``event_id``, ``status``, ``updated_at``) answers a request
    when it names its event_id no earlier than the request and at most
    ``limit`` after it.  Any answer ``done`` makes the request done, else any
    ``failed`` makes it failed; ``answered_at`` is the earliest such answer.
    Records with the same event_id and time are one request.

    On streams, records more than ``delay`` behind their stream's latest are
    too late.  Every record of the topic and every status with an event_id moves
    its stream's time on.
    """
    topic = envelopes.where(F.col("topic") == "requests").select("value", F.col("timestamp").alias("requested_at"))
    parsed = P.with_json_object(topic.withWatermark("requested_at", delay), "payload", P.utf8_text("value"))
    requests = parsed.select(P.json_string("payload", "$.event_id").alias("event_id"), "requested_at").where("event_id IS NOT NULL")
    # Other statuses stay in, since Spark would filter them out before it reads the stream's time from them.
    answers = statuses.withWatermark("updated_at", delay).select(
        F.col("event_id").alias("answered_id"), F.lower(F.trim("status")).alias("status"), "updated_at"
    )
    in_time = (
        (F.col("event_id") == F.col("answered_id"))
        & (F.col("updated_at") >= F.col("requested_at"))
        & (F.col("updated_at") <= F.col("requested_at") + F.expr(f"INTERVAL {limit}"))
    )

    def earliest(status: str):
        return F.min(F.when(F.col("status") == status, F.col("updated_at"))).alias(status)

    found = requests.join(answers, in_time, "left").groupBy("event_id", "requested_at").agg(earliest("done"), earliest("failed"))
    outcome = F.when(F.col("done").isNotNull(), "done").when(F.col("failed").isNotNull(), "failed").otherwise("unanswered")
    return found.select("event_id", "requested_at", outcome.alias("outcome"), F.coalesce("done", "failed").alias("answered_at"))


def watch_requests(envelopes: DataFrame, statuses: DataFrame, folder: str, limit: str = "10 seconds", delay: str = "1 second"):
    """Append the outcome of each request to ``folder``/out as soon as its deadline has passed; returns the query.

    Both inputs are streams.  A restart with the same folder goes on where the
    last run stopped.
    """
    R.use_disk_state(envelopes.sparkSession)
    writer = (
        request_outcomes(envelopes, statuses, limit, delay).writeStream.format("parquet")
        .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append").trigger(availableNow=True)
    )
    return R.run_to_end(R.start(envelopes.sparkSession, writer))


#: The outcomes of all requests in the tables ``envelopes`` and ``request_status``, with a limit of 10 seconds.
REQUEST_OUTCOMES_SQL = """
WITH req AS (
  SELECT DISTINCT json_extract_string(try(decode(value)), '$.event_id') AS event_id, timestamp AS requested_at
  FROM envelopes
  WHERE topic = 'requests' AND json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
    AND json_type(try(decode(value)), '$.event_id') = 'VARCHAR'
),
found AS (
  SELECT r.event_id, r.requested_at, min(updated_at) FILTER (lower(trim(status)) = 'done') AS done,
         min(updated_at) FILTER (lower(trim(status)) = 'failed') AS failed
  FROM req r LEFT JOIN request_status s
    ON s.event_id = r.event_id AND updated_at >= requested_at AND updated_at <= requested_at + INTERVAL 10 second
  GROUP BY ALL
)
SELECT event_id, requested_at,
       CASE WHEN done IS NOT NULL THEN 'done' WHEN failed IS NOT NULL THEN 'failed' ELSE 'unanswered' END AS outcome,
       coalesce(done, failed) AS answered_at
FROM found
"""
