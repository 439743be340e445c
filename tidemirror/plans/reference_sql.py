"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each constant computes one job's result from the input tables registered as
views under their names (change_records, table_specs, member_base,
payload_archive, offset_commits).  The tests run them with DuckDB and
compare with the Spark jobs.  They are written independently of the Spark
code: DuckDB's own JSON functions do the parsing.  DuckDB reads JSON numbers
as doubles, so numeric ``amount`` values are quoted before parsing to keep
them exact; the string rule then applies to them.
"""

from __future__ import annotations

_WS = r"[ \t\n\r\f\v]"

# Distinct non-blank records with their payload text.
_MSG = rf"""
rec AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value",
         decode("value") AS payload
  FROM change_records
),
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", payload AS raw,
         regexp_replace(payload, '("amount"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g') AS payload
  FROM rec
  WHERE payload IS NOT NULL AND NOT regexp_full_match(payload, '{_WS}*')
),
obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM msg)
),
env AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(j, '$.data') END AS data_type,
    CASE WHEN is_obj AND json_type(j, '$.type') <> 'NULL' THEN json_extract_string(j, '$.type') END AS "type",
    CASE WHEN is_obj AND json_type(j, '$.database') <> 'NULL' THEN json_extract_string(j, '$.database') END AS "database",
    CASE WHEN is_obj AND json_type(j, '$.table') <> 'NULL' THEN json_extract_string(j, '$.table') END AS "table",
    CASE WHEN is_obj AND json_type(j, '$.data') = 'ARRAY' THEN CAST(json_array_length(j, '$.data') AS INTEGER) END AS n_rows,
    CASE WHEN is_obj AND json_type(j, '$.data') = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(j, '$.data[*]'), lambda x: json_type(x) = 'OBJECT')), true)
    END AS all_objects
  FROM obj
),
envelope AS (
  SELECT * REPLACE (CASE WHEN reject_reason IS DISTINCT FROM 'malformed' THEN "type" END AS "type",
                    CASE WHEN reject_reason IS DISTINCT FROM 'malformed' THEN "database" END AS "database",
                    CASE WHEN reject_reason IS DISTINCT FROM 'malformed' THEN "table" END AS "table")
  FROM (SELECT *,
    CASE WHEN NOT is_obj OR (data_type IS NOT NULL AND data_type <> 'NULL' AND NOT coalesce(all_objects, false)) THEN 'malformed'
         WHEN "type" IS NULL OR "database" IS NULL OR "table" IS NULL THEN 'missing_field'
         WHEN "type" NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_type'
         WHEN data_type IS NULL OR data_type = 'NULL' OR n_rows = 0 THEN 'no_data'
    END AS reject_reason
  FROM env)
),
img AS (
  SELECT topic, "partition", "offset", "timestamp", raw, payload, "type" AS change_type, "database", "table", n_rows,
         CAST(pos AS INTEGER) AS pos, json_extract(payload, '$.data[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(n_rows)) AS pos FROM envelope WHERE reject_reason IS NULL)
)"""


def _int(field: str, typ: str) -> str:
    t, s = f"json_type(e, '$.{field}')", f"json_extract_string(e, '$.{field}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {typ}) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_WS}*[+-]?[0-9]+{_WS}*') "
            f"THEN TRY_CAST(trim({s}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS {typ}) END")


def _dec(field: str) -> str:
    t, s = f"json_type(e, '$.{field}')", f"json_extract_string(e, '$.{field}')"
    return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_WS}*[+-]?[0-9]+(\\.[0-9]{{0,9}})?{_WS}*') "
            f"THEN TRY_CAST(trim({s}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,9)) "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS DECIMAL(38,9)) END")


def _str(field: str) -> str:
    t, s = f"json_type(e, '$.{field}')", f"json_extract_string(e, '$.{field}')"
    return f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {s} END"


def _present(field: str) -> str:
    return f"coalesce(json_type(e, '$.{field}') <> 'NULL', false)"


def _typed(name: str, database: str, table: str, cols: list[tuple[str, str]], keys: list[str]) -> str:
    """CTE ``name``: typed rows of one source table with reject_reason."""
    conv = {"INT": lambda f: _int(f, "INTEGER"), "BIGINT": lambda f: _int(f, "BIGINT"),
            "STRING": _str, "DEC": _dec}
    vals = ",\n    ".join(f"{conv[t](f)} AS v_{f}" for f, t in cols)
    bad_key = " OR ".join(f"v_{k} IS NULL" for k in keys)
    bad_val = " OR ".join(f"({_present(f)} AND v_{f} IS NULL)" for f, _ in cols if f not in keys) or "false"
    out = ", ".join(f"CASE WHEN reason IS NULL THEN v_{f} END AS {f}" for f, _ in cols)
    return f"""
{name}_conv AS (
  SELECT topic, "partition", "offset", pos, change_type, "timestamp", raw, payload, n_rows, e,
    {vals}
  FROM img WHERE "database" = '{database}' AND "table" = '{table}'
),
{name} AS (
  SELECT topic, "partition", "offset", pos, change_type, "timestamp", raw, payload, n_rows, {out}, reason AS reject_reason
  FROM (SELECT *, CASE WHEN {bad_key} THEN 'bad_key' WHEN {bad_val} THEN 'bad_value' END AS reason
        FROM {name}_conv)
)"""


MEMBER_COLS = [("id", "INT"), ("name", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")]
ORDER_COLS = [("id", "BIGINT"), ("member_id", "INT"), ("status", "STRING"), ("amount", "DEC"), ("note", "STRING"),
              ("create_date", "STRING"), ("modify_date", "STRING")]
LEDGER_COLS = [("ledger_id", "BIGINT"), ("line_no", "INT"), ("account", "STRING"), ("amount", "DEC"),
               ("currency", "STRING"), ("memo", "STRING"), ("create_date", "STRING"), ("modify_date", "STRING")]

_TYPED = ",".join([_typed("member_t", "shop", "member", MEMBER_COLS, ["id"]),
                   _typed("order_t", "shop", "order_head", ORDER_COLS, ["id"]),
                   _typed("ledger_t", "billing", "ledger_line", LEDGER_COLS, ["ledger_id", "line_no"])])

_NEWEST = """
member_newest AS (
  SELECT * FROM member_t WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1
),
member_latest AS (
  SELECT id, name, create_date, modify_date FROM member_newest WHERE change_type <> 'DELETE'
),
order_latest AS (
  SELECT id, member_id, status, amount, note, create_date, modify_date FROM (
    SELECT * FROM order_t WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
  WHERE change_type <> 'DELETE'
),
ledger_latest AS (
  SELECT ledger_id, line_no, account, amount, currency, memo, create_date, modify_date FROM (
    SELECT * FROM ledger_t WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ledger_id, line_no ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
  WHERE change_type <> 'DELETE'
),
base AS (
  SELECT CAST(ID AS INTEGER) AS id, NAME AS name, CREATE_DATE AS create_date, MODIFY_DATE AS modify_date FROM member_base
),
replayed AS (
  SELECT * FROM base WHERE id NOT IN (SELECT id FROM member_newest)
  UNION ALL SELECT * FROM member_latest
)"""

_ALL = "WITH " + _MSG + "," + _TYPED + "," + _NEWEST

PARSE_ENVELOPE = _ALL + """
SELECT topic, "partition", "offset", "type", "database", "table", n_rows, reject_reason FROM envelope"""

EXPLODE_ROW_IMAGES = _ALL + """
SELECT topic, "partition", "offset", pos, "database", "table", change_type,
       CAST(len(json_keys(e)) AS INTEGER) AS n_fields FROM img"""

TYPED_MEMBER_ROWS = _ALL + """
SELECT topic, "partition", "offset", pos, change_type, id, name, create_date, modify_date, reject_reason FROM member_t"""

TYPED_ORDER_ROWS = _ALL + """
SELECT topic, "partition", "offset", pos, change_type, id, member_id, status, amount, note, create_date, modify_date,
       reject_reason FROM order_t"""

TYPED_LEDGER_ROWS = _ALL + """
SELECT topic, "partition", "offset", pos, change_type, ledger_id, line_no, account, amount, currency, memo,
       create_date, modify_date, reject_reason FROM ledger_t"""

LATEST_STATE_MEMBER = _ALL + "\nSELECT * FROM member_latest"
LATEST_STATE_ORDER_HEAD = _ALL + "\nSELECT * FROM order_latest"
LATEST_STATE_LEDGER_LINE = _ALL + "\nSELECT * FROM ledger_latest"

ROUTE_BY_TABLE_SPEC = _ALL + """
SELECT m.topic, m."partition", m."offset", m."database", m."table", s.target_name, s.target_name IS NOT NULL AS routed
FROM envelope m LEFT JOIN table_specs s ON s.source_database = m."database" AND s.source_table = m."table"
WHERE m.reject_reason IS NULL"""

_ACCEPTED_ALL = """
acc AS (
  SELECT 'ods.member' AS target_name, topic, "partition", "offset", pos, change_type, "timestamp",
         CAST(id AS VARCHAR) AS key_text FROM member_t WHERE reject_reason IS NULL
  UNION ALL
  SELECT 'ods.order_head', topic, "partition", "offset", pos, change_type, "timestamp", CAST(id AS VARCHAR)
  FROM order_t WHERE reject_reason IS NULL
  UNION ALL
  SELECT 'ods.ledger_line', topic, "partition", "offset", pos, change_type, "timestamp",
         CAST(ledger_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR) FROM ledger_t WHERE reject_reason IS NULL
)"""

CLASSIFY_CHANGES = _ALL + "," + _ACCEPTED_ALL + """
SELECT target_name, topic, "partition", "offset", pos, change_type, change_type = 'DELETE' AS is_deleted FROM acc"""

EXTRACT_ROW_KEYS = _ALL + "," + _ACCEPTED_ALL + """
SELECT target_name, topic, "partition", "offset", pos, key_text FROM acc"""

CHANGE_COUNTS_HOURLY = _ALL + "," + _ACCEPTED_ALL + """
SELECT target_name, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, change_type,
       count(*) AS "rows"
FROM acc GROUP BY ALL"""

DISTINCT_KEYS_PER_DAY = _ALL + "," + _ACCEPTED_ALL + """
SELECT target_name, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT key_text) AS keys,
       count(*) AS changes
FROM acc GROUP BY ALL"""

QUARANTINE_REJECTS = _ALL + """
SELECT topic, "partition", "offset", NULL::INTEGER AS pos, NULL::VARCHAR AS target_name, reject_reason, raw AS payload
FROM envelope WHERE reject_reason IS NOT NULL
UNION ALL SELECT topic, "partition", "offset", pos, 'ods.member', reject_reason, raw FROM member_t WHERE reject_reason IS NOT NULL
UNION ALL SELECT topic, "partition", "offset", pos, 'ods.order_head', reject_reason, raw FROM order_t WHERE reject_reason IS NOT NULL
UNION ALL SELECT topic, "partition", "offset", pos, 'ods.ledger_line', reject_reason, raw FROM ledger_t WHERE reject_reason IS NOT NULL"""

REJECT_SUMMARY = "SELECT topic, target_name, reject_reason, count(*) AS rejects FROM (" + QUARANTINE_REJECTS + ") GROUP BY ALL"

KEY_LIFECYCLE_MEMBER = _ALL + """
SELECT m.id, count(*) AS changes, count(*) FILTER (WHERE change_type = 'INSERT') AS inserts,
       count(*) FILTER (WHERE change_type = 'UPDATE') AS updates,
       count(*) FILTER (WHERE change_type = 'DELETE') AS deletes,
       bool_or(l.id IS NOT NULL) AS is_live, min("offset") AS first_offset, max("offset") AS last_offset
FROM member_t m LEFT JOIN member_latest l ON l.id = m.id
WHERE m.reject_reason IS NULL GROUP BY m.id"""

FULL_REPLAY_MEMBER = _ALL + "\nSELECT * FROM replayed"

UPSERT_MEMBER_BASE = _ALL + """,
u AS (
  SELECT id, name, create_date, modify_date FROM member_t WHERE reject_reason IS NULL AND change_type <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1
)
SELECT * FROM base WHERE id NOT IN (SELECT id FROM u) UNION ALL SELECT * FROM u"""

DELETE_FROM_MEMBER_BASE = _ALL + """
SELECT * FROM base WHERE id NOT IN (SELECT id FROM member_newest WHERE change_type = 'DELETE')"""

COMPACT_CHANGE_TABLE = _ALL + """
SELECT id, name, create_date, modify_date, change_type = 'DELETE' AS is_deleted, topic AS src_topic,
       "partition" AS src_partition, "offset" AS src_offset, pos AS src_pos FROM member_newest"""

COLUMN_MAPPING_RENAME = _ALL + """
SELECT id AS "ID", name AS "NAME", create_date AS "CREATE_DATE", modify_date AS "MODIFY_DATE" FROM member_latest"""

ORDER_STATUS_COUNTS = _ALL + """
SELECT status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount FROM order_latest GROUP BY status"""

LEDGER_BALANCES = _ALL + """
SELECT ledger_id, currency, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,9)) AS balance
FROM ledger_latest GROUP BY ledger_id, currency"""

MEMBER_ORDER_TOTALS = _ALL + """
SELECT r.id, r.name, count(o.id) AS n_orders, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(38,9)) AS total_amount
FROM replayed r LEFT JOIN order_latest o ON o.member_id = r.id GROUP BY r.id, r.name"""

ORPHAN_ORDERS = _ALL + """
SELECT id, member_id, status, amount FROM order_latest o
WHERE member_id IS NULL OR NOT EXISTS (SELECT 1 FROM replayed r WHERE r.id = o.member_id)"""

_RESUME = """
commits AS (
  SELECT query_name, topic, "partition", arg_max(end_offset, batch_id) AS resume
  FROM offset_commits WHERE committed GROUP BY ALL
),
parts AS (
  SELECT DISTINCT q.query_name, q.topic, r."partition", min(r."offset") OVER (PARTITION BY r.topic, r."partition") AS lo
  FROM (SELECT DISTINCT query_name, topic FROM offset_commits) q JOIN change_records r ON r.topic = q.topic
),
resume AS (
  SELECT p.query_name, p.topic, p."partition", coalesce(c.resume, p.lo) AS resume_offset, c.resume IS NOT NULL AS has_commit
  FROM parts p LEFT JOIN commits c USING (query_name, topic, "partition")
)"""

RESUME_AFTER_STOP = "WITH " + _RESUME + """
SELECT r.query_name, r.topic, r."partition", r.resume_offset,
       count(DISTINCT c."offset") AS records_to_read, min(c."offset") AS first_offset, max(c."offset") AS last_offset
FROM resume r LEFT JOIN change_records c
  ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" >= r.resume_offset
GROUP BY ALL"""

STATE_AT_CHECKPOINT = _ALL + "," + _RESUME + """
SELECT id, name, create_date, modify_date FROM (
  SELECT m.* FROM member_t m JOIN resume r
    ON r.query_name = 'mirror_shop' AND r.has_commit AND r.topic = m.topic AND r."partition" = m."partition"
   AND m."offset" < r.resume_offset
  WHERE m.reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY m."offset" DESC, pos DESC, m."partition" DESC, m.topic DESC) = 1)
WHERE change_type <> 'DELETE'"""

STATE_AS_OF_TIME = _ALL + """
SELECT id, name, create_date, modify_date FROM (
  SELECT * FROM member_t WHERE reject_reason IS NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
WHERE change_type <> 'DELETE'"""

LOOKUP_MEMBER_BY_ID = _ALL + "\nSELECT * FROM member_latest WHERE id IN (10, 1000, 1001, 2147483647)"

DECODE_PAYLOADS = """
SELECT topic, "partition", "offset", decode("key") AS key_text, decode("value") AS payload FROM change_records"""

DEDUPE_REDELIVERIES = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM change_records"""

READ_CHANGE_RECORDS = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM change_records"""

SUBSCRIBE_TOPICS = """
SELECT topic, "partition", "offset", "timestamp", "value" FROM change_records WHERE topic IN ('ods.billing')"""

STARTING_OFFSETS = """
SELECT topic, "partition", "offset" FROM change_records
WHERE (topic = 'ods.shop' AND (("partition" = 0 AND "offset" >= 1000) OR "partition" = 1))
   OR (topic = 'ods.billing' AND ("partition" = 0 OR ("partition" = 1 AND "offset" >= 200)
                                  OR ("partition" = 2 AND "offset" >= 400)))"""

PARTITION_INVENTORY = """
SELECT topic, "partition", count(*) AS "rows", count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(DISTINCT "offset") FILTER (WHERE "value" IS NULL) AS null_values
FROM change_records GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (coalesce(hex("key"), '~'), coalesce(hex("value"), '~'), "timestamp", "timestampType")) = 1 AS identical
FROM change_records GROUP BY ALL HAVING count(*) > 1"""

OFFSET_GAP_REPORT = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing FROM (
  SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_records))
WHERE nxt > "offset" + 1"""

HOT_KEYS_TOPK = """
WITH k AS (
  SELECT decode("key") AS key_text, count(*) AS records
  FROM (SELECT DISTINCT topic, "partition", "offset", "key" FROM change_records WHERE "key" IS NOT NULL)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key_text) AS INTEGER) AS rank, key_text, records,
       records / (SELECT sum(records) FROM k) AS share
FROM k ORDER BY records DESC, key_text LIMIT 10"""

LATE_RECORD_REPORT = """
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_records))
WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60"""

DDL_CHANGE_LOG = """
SELECT topic, "partition", "offset",
  CASE WHEN json_type(p, '$.type') = 'VARCHAR' THEN json_extract_string(p, '$.type') END AS "type",
  CASE WHEN json_type(p, '$.database') = 'VARCHAR' THEN json_extract_string(p, '$.database') END AS "database",
  CASE WHEN json_type(p, '$.table') = 'VARCHAR' THEN json_extract_string(p, '$.table') END AS "table",
  CASE WHEN json_type(p, '$.sql') = 'VARCHAR' THEN json_extract_string(p, '$.sql') END AS "sql"
FROM (SELECT DISTINCT topic, "partition", "offset",
             CASE WHEN json_valid(decode("value")) THEN decode("value") END AS p FROM change_records)
WHERE coalesce(json_type(p) = 'OBJECT' AND json_type(p, '$.isDdl') = 'BOOLEAN'
               AND json_extract_string(p, '$.isDdl') = 'true', false)"""

TEXT_ARCHIVE_ROUNDTRIP = rf"""
SELECT decode("value") AS line FROM change_records
WHERE "value" IS NOT NULL AND NOT regexp_full_match(decode("value"), '{_WS}*')"""

SCAN_MEMBER_TABLE = """
SELECT CAST(ID AS INTEGER) AS id, NAME AS name, CREATE_DATE AS create_date, MODIFY_DATE AS modify_date FROM member_base"""

READ_ARCHIVE_MESSAGES = (_ALL.replace("""  SELECT topic, "partition", "offset", "timestamp", "key", "value",
         decode("value") AS payload
  FROM change_records""", """  SELECT file_name AS topic, 0 AS "partition", line_no AS "offset", NULL::TIMESTAMPTZ AS "timestamp", NULL::BLOB AS "key",
         NULL::BLOB AS "value", "value" AS payload
  FROM payload_archive""") + """
SELECT topic AS file_name, "offset" AS line_no, "type", "database", "table", n_rows, reject_reason FROM envelope""")

ORACLES = {
    "parse_envelope": PARSE_ENVELOPE,
    "explode_row_images": EXPLODE_ROW_IMAGES,
    "typed_member_rows": TYPED_MEMBER_ROWS,
    "typed_order_rows": TYPED_ORDER_ROWS,
    "typed_ledger_rows": TYPED_LEDGER_ROWS,
    "route_by_table_spec": ROUTE_BY_TABLE_SPEC,
    "classify_changes": CLASSIFY_CHANGES,
    "extract_row_keys": EXTRACT_ROW_KEYS,
    "change_counts_hourly": CHANGE_COUNTS_HOURLY,
    "distinct_keys_per_day": DISTINCT_KEYS_PER_DAY,
    "quarantine_rejects": QUARANTINE_REJECTS,
    "reject_summary": REJECT_SUMMARY,
    "key_lifecycle_member": KEY_LIFECYCLE_MEMBER,
    "full_replay_member": FULL_REPLAY_MEMBER,
    "upsert_member_base": UPSERT_MEMBER_BASE,
    "delete_from_member_base": DELETE_FROM_MEMBER_BASE,
    "compact_change_table": COMPACT_CHANGE_TABLE,
    "column_mapping_rename": COLUMN_MAPPING_RENAME,
    "order_status_counts": ORDER_STATUS_COUNTS,
    "ledger_balances": LEDGER_BALANCES,
    "member_order_totals": MEMBER_ORDER_TOTALS,
    "orphan_orders": ORPHAN_ORDERS,
    "state_at_checkpoint": STATE_AT_CHECKPOINT,
    "state_as_of_time": STATE_AS_OF_TIME,
    "lookup_member_by_id": LOOKUP_MEMBER_BY_ID,
    "decode_payloads": DECODE_PAYLOADS,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES,
    "read_change_records": READ_CHANGE_RECORDS,
    "subscribe_topics": SUBSCRIBE_TOPICS,
    "starting_offsets": STARTING_OFFSETS,
    "ddl_change_log": DDL_CHANGE_LOG,
    "read_archive_messages": READ_ARCHIVE_MESSAGES,
}

# Jobs whose streamed or stored result equals another job's reference.
ORACLES.update({
    "stream_mirror_member": LATEST_STATE_MEMBER,
    "crash_recovery_member": LATEST_STATE_MEMBER,
    "mirror_entry_point": LATEST_STATE_MEMBER,
    "jdbc_mirror_member": LATEST_STATE_MEMBER,
    "foreach_row_writer": LATEST_STATE_MEMBER,
    "secured_stream_source": READ_CHANGE_RECORDS,
})

_W = 'PARTITION BY id ORDER BY "offset", pos, "partition", topic'

MODIFY_DATE_REGRESSIONS = _ALL + f"""
SELECT id, count(*) AS changes,
       count(*) FILTER (WHERE modify_date IS NOT NULL AND modify_date < prior) AS regressions
FROM (SELECT *, max(modify_date) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM member_t WHERE reject_reason IS NULL)
GROUP BY id HAVING count(*) FILTER (WHERE modify_date IS NOT NULL AND modify_date < prior) > 0"""

CHANGED_COLUMNS_PER_UPDATE = _ALL + f"""
SELECT topic, "partition", "offset", pos, id,
       list_filter([CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
                    CASE WHEN create_date IS DISTINCT FROM p_create THEN 'create_date' END,
                    CASE WHEN modify_date IS DISTINCT FROM p_modify THEN 'modify_date' END],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS p_name, lag(create_date) OVER w AS p_create,
             lag(modify_date) OVER w AS p_modify
      FROM member_t WHERE reject_reason IS NULL WINDOW w AS ({_W}))
WHERE change_type = 'UPDATE' AND rn > 1"""

SCD2_MEMBER_HISTORY = _ALL + f"""
SELECT id, CAST(version_no AS INTEGER) AS version_no, name, create_date, modify_date,
       "offset" AS from_offset, pos AS from_pos, to_offset, to_pos, to_offset IS NULL AS is_current
FROM (SELECT *, lead("offset") OVER w AS to_offset, lead(pos) OVER w AS to_pos,
             sum(CASE WHEN change_type <> 'DELETE' THEN 1 ELSE 0 END)
               OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_no
      FROM member_t WHERE reject_reason IS NULL WINDOW w AS ({_W}))
WHERE change_type <> 'DELETE'"""

KEY_CHANGE_BURSTS = _ALL + """,
r AS (SELECT id, "timestamp" AS ts, "offset", pos, "partition", topic FROM member_t WHERE reject_reason IS NULL),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 10 MINUTES THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, "offset", pos, "partition", topic)),
g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, "offset", pos, "partition", topic
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT id, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTES AS session_end, count(*) AS changes
FROM g GROUP BY id, sid"""

SCHEMA_DRIFT_REPORT = _ALL + r""",
spec_cols AS (
  SELECT target_name, source_database, source_table,
         regexp_extract_all(schema_ddl, '(?:^|,)\s*([A-Za-z_][A-Za-z0-9_]*)\s+', 1) AS cols
  FROM table_specs
),
r AS (SELECT c.target_name, list_distinct(json_keys(i.e)) AS fields, c.cols
      FROM img i JOIN spec_cols c ON c.source_database = i."database" AND c.source_table = i."table"),
extra AS (SELECT target_name, unnest(list_filter(fields, lambda f: NOT list_contains(cols, f))) AS field FROM r),
missing AS (SELECT target_name, unnest(list_filter(cols, lambda c: NOT list_contains(fields, c))) AS field FROM r)
SELECT target_name, field, 'extra' AS drift, count(*) AS "rows" FROM extra GROUP BY ALL
UNION ALL
SELECT target_name, field, 'missing' AS drift, count(*) AS "rows" FROM missing GROUP BY ALL"""

NET_CHANGES_BETWEEN = STATE_AT_CHECKPOINT.replace("""
SELECT id, name, create_date, modify_date FROM (
  SELECT m.* FROM member_t m JOIN resume r""", """,
a AS (SELECT id, name, create_date, modify_date FROM (
  SELECT m.* FROM member_t m JOIN resume r""") + """)
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       b.name, b.create_date, b.modify_date
FROM a FULL OUTER JOIN member_latest b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.name IS DISTINCT FROM b.name
   OR a.create_date IS DISTINCT FROM b.create_date OR a.modify_date IS DISTINCT FROM b.modify_date"""

APPEND_CHANGE_HISTORY = _ALL + """
SELECT topic, "partition", "offset", pos, change_type, change_type = 'DELETE' AS is_deleted,
       id, name, create_date, modify_date
FROM member_t WHERE reject_reason IS NULL"""

STREAM_ORDER_ROWS_BY_TRANSACTION = _ALL + """
SELECT topic, "partition", "offset", pos, id, member_id, status, amount FROM order_t
WHERE reject_reason IS NULL AND n_rows >= 2"""

CONSOLE_DEBUG_SINK = """
SELECT topic, "partition", "offset", decode("value") AS payload FROM change_records"""

CHANGE_RATE_WINDOWS_STREAM = _ALL + "," + _ACCEPTED_ALL + """,
per_record AS (SELECT topic, "partition", "offset", count(*) AS n FROM acc GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_records)
SELECT d.topic, time_bucket(INTERVAL 10 MINUTES, d."timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTES, d."timestamp") + INTERVAL 10 MINUTES AS window_end,
       count(*) AS records, CAST(sum(coalesce(p.n, 0)) AS BIGINT) AS accepted_rows
FROM d LEFT JOIN per_record p USING (topic, "partition", "offset") GROUP BY 1, 2, 3"""

BATCHED_REPLAY_MEMBER = _ALL + """,
oc AS (SELECT * FROM offset_commits WHERE query_name = 'mirror_shop'),
bn AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) - 1 AS INTEGER) AS batch_no
       FROM (SELECT DISTINCT batch_id FROM oc)),
nfinal AS (SELECT CAST(count(*) AS INTEGER) AS n FROM bn),
tagged AS (
  SELECT r.topic, r."partition", r."offset", coalesce(bn.batch_no, (SELECT n FROM nfinal)) AS batch_no
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_records
        WHERE topic IN (SELECT topic FROM oc)) r
  LEFT JOIN oc ON oc.topic = r.topic AND oc."partition" = r."partition"
              AND r."offset" >= oc.start_offset AND r."offset" < oc.end_offset
  LEFT JOIN bn ON bn.batch_id = oc.batch_id
),
allb AS (SELECT CAST(unnest(range((SELECT n FROM nfinal) + 1)) AS INTEGER) AS batch_no),
reads AS (SELECT batch_no, count(*) AS records_read FROM tagged GROUP BY 1),
mrows AS (SELECT m.*, t.batch_no FROM member_t m JOIN tagged t USING (topic, "partition", "offset")
          WHERE m.reject_reason IS NULL),
per_key AS (
  SELECT b.batch_no, m.id, arg_max(m.change_type, ("offset", pos, "partition", topic)) AS ct
  FROM allb b JOIN mrows m ON m.batch_no <= b.batch_no GROUP BY 1, 2
),
live AS (SELECT batch_no, count(*) FILTER (WHERE ct <> 'DELETE') AS live_rows FROM per_key GROUP BY 1)
SELECT b.batch_no, coalesce(r.records_read, 0) AS records_read, coalesce(l.live_rows, 0) AS live_rows
FROM allb b LEFT JOIN reads r USING (batch_no) LEFT JOIN live l USING (batch_no)"""

STREAM_MIRROR_ALL_TABLES = _ALL + """,
stats AS (
  SELECT 'ods.member' AS target_name,
         count(*) FILTER (WHERE reject_reason IS NULL) AS accepted_rows,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
         (SELECT count(*) FROM member_latest) AS live_rows,
         (SELECT count(*) FROM member_newest WHERE change_type = 'DELETE') AS deleted_keys
  FROM member_t
  UNION ALL
  SELECT 'ods.order_head', count(*) FILTER (WHERE reject_reason IS NULL), count(*) FILTER (WHERE reject_reason IS NOT NULL),
         (SELECT count(*) FROM order_latest),
         (SELECT count(*) FROM (SELECT * FROM order_t WHERE reject_reason IS NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
          WHERE change_type = 'DELETE')
  FROM order_t
  UNION ALL
  SELECT 'ods.ledger_line', count(*) FILTER (WHERE reject_reason IS NULL), count(*) FILTER (WHERE reject_reason IS NOT NULL),
         (SELECT count(*) FROM ledger_latest),
         (SELECT count(*) FROM (SELECT * FROM ledger_t WHERE reject_reason IS NULL
            QUALIFY row_number() OVER (PARTITION BY ledger_id, line_no ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
          WHERE change_type = 'DELETE')
  FROM ledger_t
)
SELECT s.target_name, coalesce(x.accepted_rows, 0) AS accepted_rows, coalesce(x.rejected_rows, 0) AS rejected_rows,
       coalesce(x.live_rows, 0) AS live_rows, coalesce(x.deleted_keys, 0) AS deleted_keys
FROM table_specs s LEFT JOIN stats x USING (target_name)"""


def _archive_chain() -> str:
    """The same message chain over payload_archive, with CTE names prefixed ``a_``."""
    import re
    chain = _MSG + "," + _TYPED
    names = ["rec", "msg", "obj", "env", "envelope", "img", "member_t_conv", "member_t", "order_t_conv", "order_t",
             "ledger_t_conv", "ledger_t"]
    for n in sorted(names, key=len, reverse=True):
        chain = re.sub(rf"(?<![A-Za-z_.\"]){n}(?= AS \(|\s|$|\))", f"a_{n}", chain)
    return chain.replace("""  SELECT topic, "partition", "offset", "timestamp", "key", "value",
         decode("value") AS payload
  FROM change_records""", """  SELECT file_name AS topic, 0 AS "partition", line_no AS "offset", NULL::TIMESTAMPTZ AS "timestamp",
         NULL::BLOB AS "key", NULL::BLOB AS "value", "value" AS payload
  FROM payload_archive""")


_BOTH = _ALL + "," + _archive_chain() + """,
both_member AS (
  SELECT id, name, create_date, modify_date, change_type, 0 AS src, topic AS f, "offset" AS l,
         NULL::BIGINT AS o, pos, NULL::INTEGER AS p, NULL::VARCHAR AS t FROM a_member_t WHERE reject_reason IS NULL
  UNION ALL
  SELECT id, name, create_date, modify_date, change_type, 1, NULL, NULL, "offset", pos, "partition", topic
  FROM member_t WHERE reject_reason IS NULL
),
both_newest AS (
  SELECT * FROM both_member
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src DESC, f DESC, l DESC, o DESC, pos DESC, p DESC, t DESC) = 1
)"""

BACKFILL_FROM_ARCHIVE_MEMBER = _BOTH + """
SELECT * FROM base WHERE id NOT IN (SELECT id FROM both_newest)
UNION ALL SELECT id, name, create_date, modify_date FROM both_newest WHERE change_type <> 'DELETE'"""

MIRROR_ALL_FROM_ARCHIVE = _BOTH + """,
both_order AS (
  SELECT id, change_type, 0 AS src, topic AS f, "offset" AS l, NULL::BIGINT AS o, pos, NULL::INTEGER AS p,
         NULL::VARCHAR AS t FROM a_order_t WHERE reject_reason IS NULL
  UNION ALL SELECT id, change_type, 1, NULL, NULL, "offset", pos, "partition", topic FROM order_t WHERE reject_reason IS NULL
),
both_ledger AS (
  SELECT ledger_id, line_no, change_type, 0 AS src, topic AS f, "offset" AS l, NULL::BIGINT AS o, pos,
         NULL::INTEGER AS p, NULL::VARCHAR AS t FROM a_ledger_t WHERE reject_reason IS NULL
  UNION ALL SELECT ledger_id, line_no, change_type, 1, NULL, NULL, "offset", pos, "partition", topic
  FROM ledger_t WHERE reject_reason IS NULL
),
stats AS (
  SELECT 'ods.member' AS target_name,
         (SELECT count(*) FROM a_member_t WHERE reject_reason IS NULL) AS archive_rows,
         (SELECT count(*) FROM member_t WHERE reject_reason IS NULL) AS record_rows,
         (SELECT count(*) FROM both_newest WHERE change_type <> 'DELETE') AS live_rows
  UNION ALL
  SELECT 'ods.order_head', (SELECT count(*) FROM a_order_t WHERE reject_reason IS NULL),
         (SELECT count(*) FROM order_t WHERE reject_reason IS NULL),
         (SELECT count(*) FROM (SELECT * FROM both_order QUALIFY row_number() OVER (PARTITION BY id
            ORDER BY src DESC, f DESC, l DESC, o DESC, pos DESC, p DESC, t DESC) = 1) WHERE change_type <> 'DELETE')
  UNION ALL
  SELECT 'ods.ledger_line', (SELECT count(*) FROM a_ledger_t WHERE reject_reason IS NULL),
         (SELECT count(*) FROM ledger_t WHERE reject_reason IS NULL),
         (SELECT count(*) FROM (SELECT * FROM both_ledger QUALIFY row_number() OVER (PARTITION BY ledger_id, line_no
            ORDER BY src DESC, f DESC, l DESC, o DESC, pos DESC, p DESC, t DESC) = 1) WHERE change_type <> 'DELETE')
)
SELECT s.target_name, coalesce(x.archive_rows, 0) AS archive_rows, coalesce(x.record_rows, 0) AS record_rows,
       coalesce(x.live_rows, 0) AS live_rows
FROM table_specs s LEFT JOIN stats x USING (target_name)"""

ORACLES.update({
    "modify_date_regressions": MODIFY_DATE_REGRESSIONS,
    "changed_columns_per_update": CHANGED_COLUMNS_PER_UPDATE,
    "scd2_member_history": SCD2_MEMBER_HISTORY,
    "key_change_bursts": KEY_CHANGE_BURSTS,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "net_changes_between": NET_CHANGES_BETWEEN,
    "append_change_history": APPEND_CHANGE_HISTORY,
    "stream_order_rows_by_transaction": STREAM_ORDER_ROWS_BY_TRANSACTION,
    "console_debug_sink": CONSOLE_DEBUG_SINK,
    "change_rate_windows_stream": CHANGE_RATE_WINDOWS_STREAM,
    "batched_replay_member": BATCHED_REPLAY_MEMBER,
    "stream_mirror_all_tables": STREAM_MIRROR_ALL_TABLES,
    "backfill_from_archive_member": BACKFILL_FROM_ARCHIVE_MEMBER,
    "mirror_all_from_archive": MIRROR_ALL_FROM_ARCHIVE,
})

REJECT_RATE_HOURLY = _ALL + """,
bad_rows AS (
  SELECT topic, "partition", "offset", count(DISTINCT pos) AS n FROM (
    SELECT topic, "partition", "offset", pos FROM member_t WHERE reject_reason IS NOT NULL
    UNION ALL SELECT topic, "partition", "offset", pos FROM order_t WHERE reject_reason IS NOT NULL
    UNION ALL SELECT topic, "partition", "offset", pos FROM ledger_t WHERE reject_reason IS NOT NULL)
  GROUP BY ALL
),
per_record AS (
  SELECT e.topic, e."partition", e."offset", e."timestamp", (e.reject_reason IS NOT NULL)::INTEGER AS bad_msg,
         coalesce(b.n, 0) AS bad_rows
  FROM envelope e LEFT JOIN bad_rows b USING (topic, "partition", "offset")
)
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start,
       count(*) AS records, CAST(sum(bad_msg) AS BIGINT) AS rejected_messages,
       CAST(sum(bad_rows) AS BIGINT) AS rejected_rows,
       sum(CASE WHEN bad_msg > 0 OR bad_rows > 0 THEN 1 ELSE 0 END) / count(*) AS reject_share
FROM per_record GROUP BY ALL"""

ORACLES.update({
    "reject_rate_hourly": REJECT_RATE_HOURLY,
})

KEY_CHANGE_RATE_TOPK = _ALL + "," + _ACCEPTED_ALL + """,
c AS (SELECT target_name, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, key_text, count(*) AS changes
      FROM acc GROUP BY ALL)
SELECT target_name, day, CAST(rank AS INTEGER) AS rank, key_text, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY target_name, day ORDER BY changes DESC, key_text) AS rank FROM c)
WHERE rank <= 10"""

ORACLES["key_change_rate_topk"] = KEY_CHANGE_RATE_TOPK

MIRROR_LAG_BY_PARTITION = "WITH " + _RESUME + """,
per_partition AS (SELECT topic, "partition", max("offset") AS end_offset, max("timestamp") AS newest
                  FROM change_records GROUP BY ALL),
unread AS (
  SELECT r.query_name, r.topic, r."partition", count(DISTINCT c."offset") AS records_behind,
         arg_min(c."timestamp", c."offset") AS first_unread
  FROM resume r JOIN change_records c
    ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" >= r.resume_offset
  GROUP BY ALL
)
SELECT r.query_name, r.topic, r."partition", r.resume_offset, p.end_offset,
       coalesce(u.records_behind, 0) AS records_behind,
       coalesce((epoch_us(p.newest) - epoch_us(u.first_unread)) / 1e6, 0.0) AS seconds_behind
FROM resume r JOIN per_partition p USING (topic, "partition")
LEFT JOIN unread u USING (query_name, topic, "partition")"""

ORDER_STATUS_DURATIONS = _ALL + f""",
r AS (SELECT *, row_number() OVER ({_W}) AS n, lag(status) OVER ({_W}) AS prev_status,
             lag(change_type) OVER ({_W}) AS prev_type
      FROM order_t WHERE reject_reason IS NULL),
turns AS (SELECT * FROM r WHERE change_type = 'DELETE' OR n = 1 OR prev_type = 'DELETE'
                             OR status IS DISTINCT FROM prev_status),
stays AS (SELECT *, epoch_us(lead("timestamp") OVER ({_W})) - epoch_us("timestamp") AS us FROM turns)
SELECT status, count(*) AS stays, count(*) FILTER (WHERE us IS NULL) AS open_stays,
       avg(us) / 1e6 AS mean_seconds, max(us) / 1e6 AS longest_seconds
FROM stays WHERE change_type <> 'DELETE' GROUP BY status"""

ORDER_CHANGE_FEED = _ALL + f""",
r AS (SELECT *, CASE WHEN change_type <> 'DELETE' THEN {{'id': id, 'member_id': member_id, 'status': status,
                  'amount': amount, 'note': note, 'create_date': create_date, 'modify_date': modify_date}} END AS after_row
      FROM order_t WHERE reject_reason IS NULL),
moves AS (SELECT topic, "partition", "offset", pos, after_row, lag(after_row) OVER ({_W}) AS before_row FROM r)
SELECT topic, "partition", "offset", pos, sign, unnest(v) FROM (
  SELECT *, -1 AS sign, before_row AS v FROM moves UNION ALL SELECT *, 1, after_row FROM moves)
WHERE v IS NOT NULL AND before_row IS DISTINCT FROM after_row"""

STREAM_ORDERS_WITH_MEMBER = _ALL + """
SELECT o.id, o.member_id, m.id IS NOT NULL AS member_known, m.name AS member_name, o.status, o.amount, o.note,
       o.create_date, o.modify_date
FROM order_latest o LEFT JOIN replayed m ON m.id = o.member_id"""

_AUDIT = _typed("audit_t", "shop", "audit_log", [("id", "BIGINT"), ("actor", "STRING"), ("action", "STRING"),
                                                ("detail", "STRING"), ("created_at", "STRING")], ["id"])

ONBOARD_AUDIT_LOG = (_ALL + "," + _AUDIT + "," + _archive_chain() + ","
                     + _AUDIT.replace("audit_t", "a_audit_t").replace("FROM img", "FROM a_img") + """
SELECT id, actor, action, detail, created_at FROM (
  SELECT * FROM (SELECT *, 0 AS src FROM a_audit_t UNION ALL SELECT *, 1 FROM audit_t) WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src DESC, CASE WHEN src = 0 THEN topic END DESC,
                             "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
WHERE change_type <> 'DELETE'""")

RESUME_WITH_ADDED_COLUMN = (_ALL + "," + _RESUME + ","
                            + _typed("flag_t", "shop", "member", [*MEMBER_COLS, ("legacy_flag", "INT")], ["id"]) + """,
both_specs AS (
  SELECT t.*, r.topic IS NOT NULL AS old FROM (
    SELECT *, NULL::INTEGER AS legacy_flag, true AS by_old FROM member_t
    UNION ALL BY NAME SELECT *, false AS by_old FROM flag_t) t
  LEFT JOIN resume r ON r.query_name = 'mirror_shop' AND r.topic = t.topic AND r."partition" = t."partition"
                    AND t."offset" < r.resume_offset)
SELECT id, name, create_date, modify_date, legacy_flag FROM (
  SELECT * FROM both_specs WHERE old = by_old AND reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
WHERE change_type <> 'DELETE'""")

REPROCESS_QUARANTINED_LEDGER = (_ALL + r""",
ungrouped AS (
  SELECT * REPLACE (CASE WHEN json_type(e, '$.amount') = 'VARCHAR' AND regexp_full_match(
                              json_extract_string(e, '$.amount'), '\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[^,]*)?\s*')
                         THEN json_merge_patch(e, json_object('amount', replace(json_extract_string(e, '$.amount'), ',', '')))
                         ELSE e END AS e)
  FROM img),""" + _typed("mended_t", "billing", "ledger_line", LEDGER_COLS, ["ledger_id", "line_no"])
                                .replace("FROM img", "FROM ungrouped") + """
SELECT ledger_id, line_no, account, amount, currency, memo, create_date, modify_date, repaired FROM (
  SELECT n.*, o.reject_reason IS NOT NULL AS repaired
  FROM mended_t n JOIN ledger_t o USING (topic, "partition", "offset", pos)
  WHERE n.reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY n.ledger_id, n.line_no
                             ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1)
WHERE change_type <> 'DELETE'""")

LAUNCH_SQL_MIRROR = _ALL + """
SELECT target_name, key_text, name, member_id, status, account, amount, currency, note, memo, create_date, modify_date
FROM (
  SELECT 'ods.member' AS target_name, CAST(id AS VARCHAR) AS key_text, * FROM member_latest
  UNION ALL BY NAME SELECT 'ods.order_head' AS target_name, CAST(id AS VARCHAR) AS key_text, * FROM order_latest
  UNION ALL BY NAME SELECT 'ods.ledger_line' AS target_name, ledger_id || '|' || line_no AS key_text, * FROM ledger_latest)"""


def _profiled(target: str, rows: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{target}' AS target_name, '{c}' AS column_name, count(*) AS \"rows\", "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {rows}" for c in columns)


PUBLISH_STREAMED_TABLES = _ALL + "\n" + " UNION ALL ".join([
    _profiled("ods.member", "member_latest", [n for n, _ in MEMBER_COLS]),
    _profiled("ods.order_head", "order_latest", [n for n, _ in ORDER_COLS]),
    _profiled("ods.ledger_line", "ledger_latest", [n for n, _ in LEDGER_COLS]),
    "SELECT 'ods.coupon', unnest(['code', 'member_id', 'value', 'expires']), 0, 0, 0"])

ORACLES.update({
    "launch_sql_mirror": LAUNCH_SQL_MIRROR,
    "publish_streamed_tables": PUBLISH_STREAMED_TABLES,
})

# Lines and records are read alike; an element's amounts are quoted, as above.
PROPOSE_TABLE_SPECS = (_ALL.replace("""  FROM change_records
),""", """  FROM change_records
  UNION ALL
  SELECT file_name, -1, line_no, NULL, NULL, NULL, "value" FROM payload_archive
),""", 1) + rf""",
vals AS (
  SELECT "database", "table", field, json_type(v) AS t, json_extract_string(v, '$') AS s
  FROM (SELECT *, json_extract(e, '$."' || field || '"') AS v FROM (SELECT *, unnest(json_keys(e)) AS field FROM img))
),
fits AS (
  SELECT *, trim(s, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS w,
         t IN ('BIGINT', 'UBIGINT') OR (t = 'VARCHAR' AND regexp_full_match(s, '{_WS}*[+-]?[0-9]+{_WS}*')) AS whole,
         t = 'VARCHAR' AND regexp_full_match(s, '{_WS}*[+-]?[0-9]+(\.[0-9]{{0,9}})?{_WS}*') AS fraction
  FROM vals
),
counted AS (
  SELECT "database", "table", field, count(*) AS present, count(*) FILTER (t <> 'NULL') AS filled,
         count(*) FILTER (whole AND TRY_CAST(w AS INTEGER) IS NOT NULL) AS ints,
         count(*) FILTER (whole AND TRY_CAST(w AS BIGINT) IS NOT NULL) AS bigints,
         count(*) FILTER ((whole OR fraction) AND TRY_CAST(w AS DECIMAL(38,9)) IS NOT NULL) AS decimals
  FROM fits GROUP BY ALL
),
named AS (
  SELECT DISTINCT "database", "table", unnest(json_extract_string(payload, '$.pkNames[*]')) AS field
  FROM envelope WHERE reject_reason IS NULL AND json_type(payload, '$.pkNames') = 'ARRAY'
)
SELECT "database", "table", field,
       CASE WHEN filled = 0 THEN 'STRING' WHEN ints >= 0.95 * filled THEN 'INT' WHEN bigints >= 0.95 * filled THEN 'BIGINT'
            WHEN decimals >= 0.95 * filled THEN 'DECIMAL(38,9)' ELSE 'STRING' END AS column_type,
       ("database", "table", field) IN (SELECT ("database", "table", field) FROM named) AS is_key, present, filled
FROM counted""")

# Every day's table is folded anew from all records until its end.
ACCOUNT_DAY_CLOSINGS = _ALL + """,
good AS (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS made FROM ledger_t WHERE reject_reason IS NULL),
tables AS (
  SELECT d.day, g.* FROM (SELECT DISTINCT made AS day FROM good) d JOIN good g ON g.made <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, ledger_id, line_no
                             ORDER BY "offset" DESC, pos DESC, "partition" DESC, topic DESC) = 1
)
SELECT day, account, currency, count(*) AS "lines", CAST(sum(amount) AS DECIMAL(38,9)) AS balance, min(amount) AS smallest,
       max(amount) AS largest
FROM tables WHERE change_type <> 'DELETE' GROUP BY day, account, currency"""

ORACLES.update({"propose_table_specs": PROPOSE_TABLE_SPECS, "account_day_closings": ACCOUNT_DAY_CLOSINGS})
