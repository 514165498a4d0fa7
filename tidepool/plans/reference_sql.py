"""Reference SQL (DuckDB) for the message-topic jobs, used by the tests.

Tables are registered as views under their own names.  These common table
expressions restate the decoding rules in SQL: distinct records by
(topic, partition, offset), UTF-8 text, JSON objects, string and integer
fields, and payload times (UTC unless the text carries an offset).
"""

# Payload time text accepted as a time; same rule as tidepool.functions.payloads.
TIME_TEXT = r"\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?"


def records_cte(topic: str, name: str) -> str:
    """Distinct records of ``topic`` with ``s`` (value as UTF-8 text) and ``o`` (s if a JSON object)."""
    return f"""
{name}_rec AS (
  SELECT "partition", "offset", timestamp, key, value, headers, try(decode(value)) AS s
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM envelopes WHERE topic = '{topic}')
),
{name} AS (
  SELECT *, CASE WHEN s IS NOT NULL AND regexp_matches(s, '^\\s*\\{{') AND json_valid(s) AND json_type(s) = 'OBJECT'
                 THEN s END AS o
  FROM {name}_rec
)"""


def text_field(obj: str, field: str) -> str:
    return f"CASE WHEN json_type({obj}, '$.{field}') = 'VARCHAR' THEN json_extract_string({obj}, '$.{field}') END"


def time_field(obj: str, field: str) -> str:
    t = text_field(obj, field)
    return f"CASE WHEN regexp_full_match({t}, '{TIME_TEXT}') THEN try_cast({t} AS TIMESTAMPTZ) END"


def int_field(obj: str, field: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({obj}, '$.{field}') AS {sql_type}) END"
    )


USER_EVENTS_CTE = records_cte("user_events", "ue_raw") + f""",
ue_all AS (
  SELECT "partition", "offset", timestamp, s, o,
    CASE WHEN regexp_full_match({text_field('o', 'userId')}, '[+-]?[0-9]+')
         THEN try_cast({text_field('o', 'userId')} AS BIGINT) END AS user_id,
    {time_field('o', 'timestamp')} AS event_time,
    {text_field('o', 'api_key')} AS api_key,
    {text_field('o', 'type')} AS type,
    {text_field('o', 'name')} AS name,
    {text_field('o', 'place')} AS place
  FROM ue_raw
),
ue_tagged AS (
  SELECT *, o IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL AS decoded FROM ue_all
),
ue AS (SELECT * FROM ue_tagged WHERE decoded),
keys_latest AS (
  SELECT api_key, arg_max(account_id, valid_from) AS account_id, arg_max(plan, valid_from) AS plan
  FROM (SELECT DISTINCT * FROM api_keys) GROUP BY api_key
)"""

WORDS_CTE = records_cte("words", "w_raw") + f""",
w_all AS (
  SELECT "partition", "offset", timestamp, o, {text_field('o', 'word')} AS word, {time_field('o', 'timestamp')} AS event_time
  FROM w_raw
),
words AS (SELECT * FROM w_all WHERE o IS NOT NULL AND word IS NOT NULL AND event_time IS NOT NULL)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


API_ENRICH_SQL = _with(USER_EVENTS_CTE, """
SELECT ue."partition", ue."offset", ue.user_id, ue.event_time, ue.api_key, k.account_id, k.plan
FROM ue JOIN keys_latest k ON ue.api_key = k.api_key
""")

REFRESHING_SIDE_JOIN_SQL = _with(USER_EVENTS_CTE, """
SELECT ue."partition", ue."offset", ue.user_id, ue.event_time, ue.api_key, k.account_id, k.plan, k.valid_from
FROM ue ASOF LEFT JOIN (SELECT DISTINCT * FROM api_keys) k
  ON ue.api_key = k.api_key AND ue.event_time >= k.valid_from
""")

SIDE_LIST_JOIN_SQL = _with(USER_EVENTS_CTE, """,
wnd AS (SELECT *, time_bucket(INTERVAL 1 hour, event_time) AS window_start FROM ue),
s AS (SELECT window_start, list_sort(list(DISTINCT user_id)) AS users FROM wnd WHERE type = 'signup' GROUP BY 1)
SELECT wnd."partition", wnd."offset", wnd.user_id, wnd.event_time, wnd.window_start,
       coalesce(s.users, []::BIGINT[]) AS signup_users
FROM wnd LEFT JOIN s USING (window_start) WHERE wnd.type = 'click'
""")

FILL_PLACE_SQL = _with(USER_EVENTS_CTE, """,
f AS (
  SELECT user_id, first(place ORDER BY event_time, "partition", "offset") FILTER (WHERE place IS NOT NULL) AS place_filled
  FROM ue GROUP BY user_id
)
SELECT ue."partition", ue."offset", ue.user_id, ue.event_time, ue.place, f.place_filled
FROM ue JOIN f USING (user_id)
""")

LOAD_WITH_REJECTS_SQL = _with(USER_EVENTS_CTE, """
SELECT "partition", "offset",
  CASE WHEN decoded THEN user_id END AS user_id, CASE WHEN decoded THEN event_time END AS event_time,
  CASE WHEN decoded THEN api_key END AS api_key, CASE WHEN decoded THEN type END AS type,
  CASE WHEN decoded THEN name END AS name, CASE WHEN decoded THEN place END AS place,
  CASE WHEN o IS NULL THEN 'undecodable' WHEN NOT decoded THEN 'schema' END AS reject_reason,
  CASE WHEN NOT decoded THEN date_trunc('minute', timestamp) END AS reject_window
FROM ue_tagged
""")

COGROUP_SQL = _with(USER_EVENTS_CTE, """,
vb AS (SELECT id, list(bytes ORDER BY bytes) AS viewing_bytes FROM viewing GROUP BY id),
et AS (SELECT user_id AS id, list(type ORDER BY type) FILTER (WHERE type IS NOT NULL) AS event_types FROM ue GROUP BY 1)
SELECT coalesce(vb.id, et.id) AS id, coalesce(vb.viewing_bytes, []::BIGINT[]) AS viewing_bytes,
       coalesce(et.event_types, []::VARCHAR[]) AS event_types
FROM vb FULL JOIN et ON vb.id = et.id
""")

ROUTE_BY_TAG_SQL = _with(USER_EVENTS_CTE, """
SELECT "partition", "offset", user_id,
  CASE WHEN type IN ('play', 'pause', 'seek', 'stop', 'signup', 'click') THEN type ELSE 'other' END AS tag
FROM ue
""")

DEAD_LETTER_SPLIT_SQL = _with(USER_EVENTS_CTE, """
SELECT ue."partition", ue."offset", CASE WHEN k.api_key IS NULL THEN 'error' ELSE 'ok' END AS status,
  k.account_id, CASE WHEN k.api_key IS NULL THEN 'unknown_api_key' END AS error_reason,
  CASE WHEN k.api_key IS NULL THEN ue.s END AS input
FROM ue LEFT JOIN keys_latest k ON ue.api_key = k.api_key
""")

MULTI_STAGE_DEAD_LETTER_SQL = _with(USER_EVENTS_CTE, """,
viewers AS (SELECT DISTINCT id FROM viewing),
st AS (
  SELECT t."partition", t."offset", t.s, t.type, k.account_id,
    CASE WHEN NOT t.decoded THEN 'decode' WHEN k.api_key IS NULL THEN 'api_key' WHEN v.id IS NULL THEN 'viewer' END AS step
  FROM ue_tagged t LEFT JOIN keys_latest k ON t.api_key = k.api_key LEFT JOIN viewers v ON v.id = t.user_id
)
SELECT "partition", "offset", CASE WHEN step IS NULL THEN 'ok' ELSE 'failed' END AS status, step,
       CASE WHEN step IS NULL THEN account_id END AS account_id, CASE WHEN step IS NOT NULL THEN s END AS input
FROM st WHERE step IS NOT NULL OR type IS NOT NULL
""")

USER_EVENT_SESSIONS_SQL = _with(USER_EVENTS_CTE, """,
g AS (
  SELECT user_id, event_time, type,
    CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
           OR event_time >= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 minute
         THEN 1 ELSE 0 END AS st
  FROM ue
),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 minute AS session_end,
       CAST(count(*) AS INTEGER) AS n, coalesce(list(type ORDER BY type) FILTER (WHERE type IS NOT NULL), []::VARCHAR[]) AS types
FROM n GROUP BY user_id, sn
""")

WORDS_TUMBLING_SQL = _with(WORDS_CTE, """
SELECT time_bucket(INTERVAL 60 second, event_time) AS window_start,
       time_bucket(INTERVAL 60 second, event_time) + INTERVAL 60 second AS window_end, word, count(*) AS count
FROM words GROUP BY 1, 2, 3
""")

WORDS_SLIDING_SQL = _with(WORDS_CTE, """,
w2 AS (
  SELECT time_bucket(INTERVAL 60 second, event_time) AS window_start, word FROM words
  UNION ALL
  SELECT time_bucket(INTERVAL 60 second, event_time) - INTERVAL 60 second, word FROM words
)
SELECT window_start, window_start + INTERVAL 120 second AS window_end, word, count(*) AS count
FROM w2 GROUP BY 1, 2, 3
""")

WORDS_FINALIZED_SQL = _with(WORDS_CTE, """,
w2 AS (
  SELECT time_bucket(INTERVAL 30 second, event_time) AS start, word FROM words
  UNION ALL
  SELECT time_bucket(INTERVAL 30 second, event_time) - INTERVAL 30 second, word FROM words
)
SELECT start, start + INTERVAL 60 second AS "end", word, count(*) AS count
FROM w2 GROUP BY 1, 2, 3
HAVING start + INTERVAL 60 second <= (SELECT max(event_time) FROM words) - INTERVAL 60 second
""")

WORDS_RUNNING_SQL = _with(WORDS_CTE, """
SELECT word, count(*) AS count FROM words GROUP BY word
""")

WORDS_DB_SQL = _with(WORDS_CTE, """
SELECT "partition", "offset", word, event_time FROM words
""")

WORDS_ARCHIVE_SQL = _with(WORDS_CTE, """
SELECT "partition", "offset", word, event_time FROM w_all WHERE o IS NOT NULL
""")

AD_COUNTS_SQL = _with(records_cte("ad_counts", "ac"), f""",
d AS (SELECT {int_field('o', 'num')} AS num, {time_field('o', 'timestamp')} AS event_time FROM ac WHERE o IS NOT NULL)
SELECT time_bucket(INTERVAL 60 second, event_time) AS window_start,
       time_bucket(INTERVAL 60 second, event_time) + INTERVAL 60 second AS window_end,
       CAST(sum(num) AS BIGINT) AS total, count(*) AS n
FROM d WHERE num IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
""")

NUMBERS_EVEN_SQL = _with(records_cte("numbers", "nr"), f""",
d AS (SELECT "partition", "offset", {int_field('o', 'number', 'INTEGER')} AS number FROM nr WHERE o IS NOT NULL)
SELECT "partition", "offset", number FROM d WHERE number IS NOT NULL AND number % 2 = 0
""")

NUMBERS_DISTINCT_SQL = _with(records_cte("numbers", "nr"), f""",
d AS (SELECT {int_field('o', 'number', 'INTEGER')} AS number FROM nr WHERE o IS NOT NULL)
SELECT DISTINCT number FROM d WHERE number IS NOT NULL
""")

PERSON_CONFORM_SQL = _with(records_cte("person", "pr"), f"""
SELECT "partition", "offset", {text_field('o', 'first')} AS first, {text_field('o', 'last')} AS last,
       {text_field('o', 'middle')} AS middle
FROM pr WHERE o IS NOT NULL AND {text_field('o', 'first')} IS NOT NULL AND {text_field('o', 'last')} IS NOT NULL
""")

UTF8_DECODE_SQL = """
SELECT topic, "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text,
       coalesce(try(decode(value)) IS NOT NULL, false) AS valid_utf8
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM envelopes)
"""

RESPONSE_VALIDATE_SQL = _with(records_cte("responses", "rr"), """,
h AS (
  SELECT *, try(decode(list_filter(headers, lambda x: x.key = 'status_code')[1].value)) AS code_text FROM rr
),
c AS (
  SELECT *, CASE WHEN regexp_full_match(code_text, '\\s*[+-]?[0-9]+\\s*') THEN try_cast(trim(code_text) AS INTEGER) END AS status_code
  FROM h
),
r AS (
  SELECT "partition", "offset", status_code,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
         WHEN o IS NULL THEN 'not_object'
         WHEN json_type(o, '$.id') IS NULL OR json_type(o, '$.id') = 'NULL' THEN 'missing_id' END AS reason
  FROM c
)
SELECT "partition", "offset", status_code, reason IS NULL AS valid, reason FROM r
""")

KV_ENTRIES_SQL = _with(records_cte("kv", "kr"), """,
e AS (SELECT "partition", "offset", timestamp, headers, o, unnest(json_keys(o)) AS entry_key FROM kr WHERE o IS NOT NULL),
v AS (
  SELECT *, json_extract(o, '$."' || entry_key || '"') AS val FROM e
)
SELECT "partition", "offset", entry_key,
  CASE WHEN json_type(val) = 'VARCHAR' THEN val ->> '$' WHEN json_type(val) = 'NULL' THEN NULL ELSE CAST(val AS VARCHAR) END AS entry_value,
  strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
  date_trunc('minute', timestamp) AS window_start,
  try(decode(list_filter(headers, lambda x: x.key = 'origin')[1].value)) AS origin,
  try(decode(list_filter(headers, lambda x: x.key = 'batch')[1].value)) AS batch
FROM v
""")

TOPIC_RELAY_SQL = """
SELECT key, value, headers, 'relayed' AS topic, topic AS source_topic, "partition" AS source_partition,
       "offset" AS source_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM envelopes WHERE topic IN ('words', 'user_events'))
"""

WORDS_SLIDING_WATERMARK_SQL = WORDS_SLIDING_SQL

KV_VALIDATE_SPLIT_SQL = _with(records_cte("kv", "kr"), """,
e AS (SELECT "partition", "offset", o, unnest(json_keys(o)) AS entry_key FROM kr WHERE o IS NOT NULL),
v AS (SELECT *, json_extract(o, '$."' || entry_key || '"') AS val FROM e)
SELECT "partition", "offset", entry_key,
  CASE WHEN json_type(val) = 'VARCHAR' THEN val ->> '$' WHEN json_type(val) = 'NULL' THEN NULL ELSE CAST(val AS VARCHAR) END AS entry_value,
  CASE WHEN entry_key = '' OR unicode(lower(substr(entry_key, 1, 1))) < 110 THEN 'bad' ELSE 'good' END AS outcome
FROM v
UNION ALL
SELECT "partition", "offset", NULL, NULL, 'invalid' FROM kr WHERE o IS NULL
""")

REQUEST_EXPORT_SQL = _with(records_cte("requests", "rq"), f""",
d AS (
  SELECT timestamp, "partition", "offset", {text_field('o', 'event_id')} AS event_id,
         {int_field('o', 'order_id')} AS order_id,
         CASE WHEN regexp_full_match({text_field('o', 'date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN try_cast({text_field('o', 'date')} AS DATE) END AS date
  FROM rq WHERE o IS NOT NULL
),
f AS (
  SELECT event_id, arg_min(order_id, (timestamp, "partition", "offset")) AS order_id,
         arg_min(date, (timestamp, "partition", "offset")) AS date
  FROM d WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND date IS NOT NULL GROUP BY event_id
),
c AS (SELECT date, order_id, count(*) AS n FROM ad_rows GROUP BY 1, 2)
SELECT f.event_id, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_exported, 'done' AS status
FROM f LEFT JOIN c ON c.date = f.date AND c.order_id = f.order_id
""")

WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count, word || ': ' || count(*) AS line FROM w GROUP BY word
"""

HOUSING_CSV_PARSE_SQL = """
WITH f AS (
  SELECT ordinal, CASE WHEN line = '' THEN [] ELSE regexp_extract_all(line, '(?:^ *|, *)("(?:[^"]|"")*"|[^,]*)', 1) END AS raw
  FROM housing_lines
)
SELECT ordinal, CAST(len(raw) AS INTEGER) AS n_fields,
  list_transform(raw, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                              THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS fields
FROM f
"""

SERVER_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT serverID, CPU_Utilization, timestamp FROM server_readings
),
t AS (SELECT serverID, CPU_Utilization, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS ts FROM r),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts >= lag(ts) OVER w + INTERVAL 5 second THEN 1 ELSE 0 END AS st
  FROM t WINDOW w AS (PARTITION BY serverID ORDER BY ts)
),
n AS (SELECT *, sum(st) OVER (PARTITION BY serverID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT serverID, min(ts)::TIMESTAMPTZ AS session_start, (max(ts) + INTERVAL 5 second)::TIMESTAMPTZ AS session_end,
       CAST(count(*) AS INTEGER) AS n,
       coalesce(list(CPU_Utilization ORDER BY CPU_Utilization) FILTER (WHERE CPU_Utilization IS NOT NULL), []::INTEGER[]) AS cpu_values
FROM n GROUP BY serverID, sn
"""

STUDENTS_DB_SQL = """
WITH k AS (
  SELECT first_name, last_name FROM students WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) = 1
)
SELECT s.first_name, s.last_name, s.age FROM students s JOIN k USING (first_name, last_name)
WHERE s.age IS NOT NULL AND length(s.first_name) <= 40 AND length(s.last_name) <= 40
"""

DOC_SNAPSHOT_CTE = """
snap AS (
  SELECT collection, doc_name, op, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, doc_name
                                 ORDER BY written_at DESC, (op = 'delete') DESC, payload DESC NULLS LAST) AS r
    FROM doc_writes
  ) WHERE r = 1
)"""

DOC_FETCH_SQL = f"""
WITH {DOC_SNAPSHOT_CTE},
keys AS (SELECT DISTINCT collection, doc_name FROM doc_writes)
SELECT k.collection, k.doc_name, CASE WHEN s.op = 'set' THEN s.payload END AS payload,
       coalesce(s.op = 'set' AND s.payload IS NOT NULL, false) AS found
FROM keys k LEFT JOIN snap s USING (collection, doc_name)
"""

DOC_NESTED_PATH_SQL = """
WITH p AS (SELECT collection, doc_name, written_at, try(json(payload)) AS j FROM doc_writes WHERE op = 'set')
SELECT collection, doc_name, written_at,
  CASE WHEN json_type(j, '$.person.name') = 'VARCHAR' THEN json_extract_string(j, '$.person.name') END AS name,
  CASE WHEN json_type(j, '$.person.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(j, '$.person.age') AS INTEGER) END AS age
FROM p
"""

LIST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns"
    for t in ["viewing", "ad_rows", "envelopes", "server_readings", "purchases", "students", "api_keys",
              "housing_lines", "dept_series", "request_status", "doc_writes"]
)


def trend_outlier_sql(next_step: bool) -> str:
    """Outlier test of each series' last point; prediction at x = n (next step) or x = n - 1."""
    x_pred = "d.n" if next_step else "d.n - 1"
    return f"""
WITH d AS (
  SELECT key, "values" AS v, CAST(coalesce(len("values"), 0) AS INTEGER) AS n,
    CASE WHEN "values" IS NULL THEN 'no_values'
         WHEN list_bool_or(list_transform("values", lambda e: e IS NULL)) THEN 'null_value'
         WHEN len("values") < 2 THEN 'too_short' END AS error_reason
  FROM dept_series
),
p AS (
  SELECT key, n, CAST(generate_subscripts(v[1:n - 1], 1) - 1 AS DOUBLE) AS x, unnest(v[1:n - 1]) AS y
  FROM d WHERE error_reason IS NULL
),
f AS (
  SELECT key, any_value(n) AS fit_n,
    CASE WHEN any_value(n) = 2 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
    CASE WHEN any_value(n) = 2 THEN any_value(y) ELSE regr_intercept(y, x) END AS intercept
  FROM p GROUP BY key
),
r AS (
  SELECT f.key, stddev_pop(p.y - (f.intercept + f.slope * p.x)) AS deviation
  FROM f JOIN p USING (key) GROUP BY f.key
)
SELECT d.key, d.n, f.slope, f.intercept, r.deviation,
  f.intercept + f.slope * ({x_pred}) AS prediction,
  CASE WHEN d.error_reason IS NULL THEN d.v[d.n] END AS last,
  CASE WHEN d.error_reason IS NULL THEN abs(d.v[d.n] - (f.intercept + f.slope * ({x_pred}))) > 3 * r.deviation END AS is_outlier,
  d.error_reason
FROM d LEFT JOIN f USING (key) LEFT JOIN r USING (key)
"""


TREND_OUTLIER_NEXT_STEP_SQL = trend_outlier_sql(True)
TREND_OUTLIER_LAST_POINT_SQL = trend_outlier_sql(False)
