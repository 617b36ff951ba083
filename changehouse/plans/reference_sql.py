"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables as views.

Each statement is an independent, plain-SQL formulation of a job, used to test the
Spark jobs: the feed ones re-implement message validation with DuckDB's JSON
functions instead of Spark's parser.
"""

from __future__ import annotations

# JSON types DuckDB reports for whole numbers.
_INT = "('BIGINT', 'UBIGINT')"

# Image fields declared as whole numbers, per topic table.
_INT_FIELDS = {
    "customers": ("ID", "DateOfBirth"),
    "products": ("ID", "QuantityInStock"),
    "order_items": ("ID", "OrderID", "CustomerID", "ProductID", "Quantity", "OrderedAt"),
}


def _int_ok(path: str) -> str:
    return f"coalesce(json_type(env, '{path}') IN {_INT} OR json_type(env, '{path}') = 'NULL', true)"


def _typed_images() -> str:
    per_table = []
    for table, fields in _INT_FIELDS.items():
        checks = " AND ".join(_int_ok(f"$.{img}.{f}") for img in ("before", "after") for f in fields)
        per_table.append(f"(topic = 'sales.commerce_db.{table}' AND {checks})")
    return "(" + " OR ".join(per_table) + ")"


# Valid, distinct changes: one row per message key with its earliest landing day.
VALID_CHANGES_CTE = f"""
WITH objects AS (
  SELECT topic, kafka_partition, kafka_offset, landed_at,
         CASE WHEN json_type(value::JSON, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
              ELSE value::JSON END AS env
  FROM cdc_messages
  WHERE value IS NOT NULL AND trim(value) NOT IN ('', 'null') AND json_valid(value)
    AND json_type(value::JSON) = 'OBJECT'
), typed AS (
  SELECT * FROM objects
  WHERE {_typed_images()}
    AND {_int_ok("$.source.pos")} AND {_int_ok("$.source.row")} AND {_int_ok("$.ts_ms")}
    AND {_int_ok("$.source.ts_ms")}
), fields AS (
  SELECT topic, kafka_partition, kafka_offset, landed_at,
         json_extract_string(env, '$.op') AS op,
         json_extract_string(env, '$.source.table') AS "table",
         coalesce(CAST(json_extract(env, '$.after.ID') AS BIGINT), CAST(json_extract(env, '$.before.ID') AS BIGINT)) AS id,
         CAST(json_extract(env, '$.source.pos') AS BIGINT) AS seq,
         CAST(json_extract(env, '$.source.row') AS INTEGER) AS seq_row,
         CAST(json_extract(env, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         json_type(env, '$.after') = 'OBJECT' AS has_after,
         json_type(env, '$.before') = 'OBJECT' AS has_before
  FROM typed
), valid AS (
  SELECT * FROM fields
  WHERE op IN ('r', 'c', 'u', 'd')
    AND ((op IN ('r', 'c', 'u') AND coalesce(has_after, false)) OR (op = 'd' AND coalesce(has_before, false)))
    AND id IS NOT NULL
), changes AS (
  SELECT topic, kafka_partition, kafka_offset, any_value(op) AS op, any_value("table") AS "table", any_value(id) AS id,
         any_value(seq) AS seq, any_value(seq_row) AS seq_row, any_value(source_ts_ms) AS source_ts_ms,
         min(landed_at) AS landed_at, CAST(timezone('UTC', min(landed_at)) AS DATE) AS dt
  FROM valid GROUP BY topic, kafka_partition, kafka_offset
)
"""

CHANGE_VOLUME_DAILY = VALID_CHANGES_CTE + """
SELECT dt, "table", op, count(*) AS changes, count(DISTINCT id) AS keys
FROM changes GROUP BY dt, "table", op
"""

CDC_METADATA_KEYS = VALID_CHANGES_CTE + """
SELECT id, op, "table", seq, seq_row FROM changes
"""

LANDING_LAG_REPORT = VALID_CHANGES_CTE + """
SELECT "table", dt, count(*) AS changes,
       max(epoch_ms(landed_at) - source_ts_ms) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_ms(landed_at) - source_ts_ms > 3600000) AS late_changes,
       count(*) FILTER (WHERE CAST(make_timestamp(source_ts_ms * 1000) AS DATE) <> dt) AS cross_day
FROM changes GROUP BY "table", dt
"""

OFFSET_GAP_CHECK = """
WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM cdc_messages),
n AS (
  SELECT topic, kafka_partition, kafka_offset,
         lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt
  FROM o
)
SELECT topic, kafka_partition, kafka_offset + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
"""

REDELIVERY_REPORT = """
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, min(landed_at) AS first_landed_at,
         count(*) AS n_rows, count(DISTINCT object_key) AS n_objects
  FROM cdc_messages GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, CAST(timezone('UTC', first_landed_at) AS DATE) AS dt, count(*) AS messages,
       count(*) FILTER (WHERE n_objects > 1) AS redelivered,
       sum(n_objects) - count(*) AS extra_objects,
       sum(n_rows) - sum(n_objects) AS repeated_rows
FROM m GROUP BY topic, dt
"""

DEDUPE_REDELIVERIES = """
SELECT topic, kafka_partition, kafka_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
       any_value(kafka_ts) AS kafka_ts, first(object_key ORDER BY landed_at, object_key) AS first_object_key,
       min(landed_at) AS first_landed_at, count(*) AS copies
FROM cdc_messages GROUP BY topic, kafka_partition, kafka_offset
"""

DIM_LEVEL_BUILD = """
SELECT level, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS id
FROM (SELECT DISTINCT level, md5(level) AS h FROM loyalty_levels WHERE level IS NOT NULL)
"""

SNAPSHOT_DIFF_CHANGES = """
WITH o AS (SELECT * FROM customer_snapshots WHERE snapshot_id = 1),
     n AS (SELECT * FROM customer_snapshots WHERE snapshot_id = 2)
SELECT coalesce(o.ID, n.ID) AS id,
       CASE WHEN o.ID IS NULL THEN 'c' WHEN n.ID IS NULL THEN 'd' ELSE 'u' END AS op,
       o.Email AS before_email, n.Email AS after_email,
       o.LastName AS before_last_name, n.LastName AS after_last_name,
       o.PhoneNumber AS before_phone_number, n.PhoneNumber AS after_phone_number,
       CAST(2 AS BIGINT) AS seq
FROM o FULL OUTER JOIN n ON o.ID = n.ID
WHERE o.ID IS NULL OR n.ID IS NULL
   OR o.FirstName IS DISTINCT FROM n.FirstName OR o.MiddleName IS DISTINCT FROM n.MiddleName
   OR o.LastName IS DISTINCT FROM n.LastName OR o.Email IS DISTINCT FROM n.Email
   OR o.AddressLine1 IS DISTINCT FROM n.AddressLine1 OR o.AddressLine2 IS DISTINCT FROM n.AddressLine2
   OR o.PhoneNumber IS DISTINCT FROM n.PhoneNumber OR o.Gender IS DISTINCT FROM n.Gender
   OR o.DateOfBirth IS DISTINCT FROM n.DateOfBirth
"""

FILE_SINK = "SELECT customer_id, level, assigned_at, assigned_by FROM loyalty_levels"

FILE_SCAN = (
    "SELECT object_key, topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value, landed_at FROM cdc_messages"
)

# Job name -> reference statement.
BY_JOB = {
    "change_volume_daily": CHANGE_VOLUME_DAILY,
    "landing_lag_report": LANDING_LAG_REPORT,
    "offset_gap_check": OFFSET_GAP_CHECK,
    "redelivery_report": REDELIVERY_REPORT,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES,
    "dim_level_build": DIM_LEVEL_BUILD,
    "snapshot_diff_changes": SNAPSHOT_DIFF_CHANGES,
    "file_sink": FILE_SINK,
    "file_scan": FILE_SCAN,
}
