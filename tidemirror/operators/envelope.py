"""Change envelopes: decoding, validation and row images.

A change message is one JSON object ``{"type", "database", "table",
"data": [row images]}``; extended messages add fields that are ignored.
Each record is parsed exactly once into a VARIANT; every later step reads
fields from that binary value instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemirror.functions.fence import evaluate_once
from tidemirror.functions.payload import WHITESPACE, decode_utf8, is_blank

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
POSITION = ["topic", "partition", "offset"]

# Reject reasons of whole messages, in the order they are checked.
MALFORMED, MISSING_FIELD, UNKNOWN_TYPE, NO_DATA = "malformed", "missing_field", "unknown_type", "no_data"


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``payload`` and ``key_text``: value and key bytes as UTF-8 text."""
    return records.withColumn("payload", decode_utf8("value")).withColumn("key_text", decode_utf8("key"))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Every record's key and payload as text, copies kept."""
    return records.select("topic", "partition", "offset", decode_utf8("key").alias("key_text"),
                          decode_utf8("value").alias("payload"))


# Follows the payload in an array, so that anything after its first JSON value shows.
END = "end of payload"


def _get(msg: Column, field: str, typ: str) -> Column:
    return F.try_variant_get(msg, f"$[0]['{field}']", typ)


def _parse(payload: Column) -> Column:
    """The payload followed by an end mark, as one JSON array; null if that is no JSON."""
    body = F.btrim(payload, F.lit(WHITESPACE))
    # Trimming is slow on long texts, and most payloads don't need it.
    braced = (payload.startswith("{") & payload.endswith("}")) | (body.startswith("{") & body.endswith("}"))
    return F.when(braced,
                  F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END}"]'))))


def _is_one_object(msg: Column) -> Column:
    """True if exactly one JSON object stands before the end mark."""
    return F.coalesce(F.try_variant_get(msg, "$[1]", "string") == END, F.lit(False))


def parse_object(payload: Column) -> Column:
    """The payload as a VARIANT if it is exactly one JSON object, else null."""
    msg = _parse(payload)
    return F.when(_is_one_object(msg), F.try_variant_get(msg, "$[0]", "variant"))


def parse_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Validate each non-blank payload as a change envelope.

    Blank and null payloads are dropped (they carry nothing).  Adds ``type``,
    ``database``, ``table``, ``n_rows``, ``reject_reason``, the parsed message
    ``_msg`` and its row images ``_elems`` (an array of field maps).

    ``reject_reason`` is the first rule that fails: ``malformed`` (not one
    JSON object, or ``data`` present but not an array of objects),
    ``missing_field`` (type, database or table absent or null),
    ``unknown_type`` (type not exactly INSERT, UPDATE or DELETE) and
    ``no_data`` (data absent, null or empty).  ``type``, ``database`` and
    ``table`` are null on malformed messages.
    """
    p = F.col(payload)
    base = df.filter(~is_blank(p))
    keep = base.columns
    parsed = evaluate_once(base, keep, _msg=_parse(p)).withColumn(
        "_msg", F.when(_is_one_object(F.col("_msg")), F.col("_msg")))
    msg = F.col("_msg")
    data = _get(msg, "data", "variant")
    elems = _get(msg, "data", "array<map<string,variant>>")
    # Data fields first: the reject reason below reads them by name.
    staged = evaluate_once(parsed, keep + ["_msg"],
                           _data_absent=data.isNull() | F.is_variant_null(data), _elems=elems,
                           type=_get(msg, "type", "string"), database=_get(msg, "database", "string"),
                           table=_get(msg, "table", "string"))
    elems = F.col("_elems")
    objects_only = elems.isNotNull() & ~F.exists(elems, lambda e: e.isNull())
    typ, db, tb = F.col("type"), F.col("database"), F.col("table")
    reason = (F.when(msg.isNull() | (~F.col("_data_absent") & ~objects_only), F.lit(MALFORMED))
              .when(typ.isNull() | db.isNull() | tb.isNull(), F.lit(MISSING_FIELD))
              .when(~typ.isin(*CHANGE_TYPES), F.lit(UNKNOWN_TYPE))
              .when(F.col("_data_absent") | (F.size(elems) == 0), F.lit(NO_DATA)))
    checked = evaluate_once(staged, keep + ["_msg", "_elems", "type", "database", "table"],
                            n_rows=F.when(elems.isNotNull(), F.size(elems)).cast("int"),
                            reject_reason=reason)
    well_formed = ~F.col("reject_reason").eqNullSafe(MALFORMED)
    return checked.withColumns({name: F.when(well_formed, F.col(name)) for name in ("type", "database", "table")})


def explode_rows(messages: DataFrame) -> DataFrame:
    """One row per element of a valid message's data, with its position.

    Adds ``pos`` (from 0, array order), ``change_type`` and ``_row`` (the
    element's field map).  Rejected messages contribute nothing.
    """
    valid = messages.filter(F.col("reject_reason").isNull())
    cols = [c for c in valid.columns if c not in ("_elems", "_msg")]
    return (valid.select(*cols, F.posexplode("_elems").alias("pos", "_row"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("change_type", F.col("type")))


def explode_all(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`explode_rows`, but a rejected message gives one row too.

    That row has its reason in ``message_reason``, no image and no source
    table, so one pass finds the rejected messages and the row images.
    """
    reason = F.col("reject_reason")
    return (messages.select(*keep, F.col("type").alias("change_type"), F.when(reason.isNull(), F.col("database")).alias("database"),
                            "table", reason.alias("message_reason"),
                            F.posexplode_outer(F.when(reason.isNull(), F.col("_elems"))).alias("pos", "_row"))
            .withColumn("pos", F.col("pos").cast("int")))


def ddl_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages flagged ``isDdl: true`` with their type, database, table and sql."""
    p = F.col(payload)
    parsed = evaluate_once(df, df.columns, _msg=F.when(~is_blank(p), _parse(p)))
    flagged = parsed.filter(_is_one_object(F.col("_msg"))).filter(F.coalesce(_get(F.col("_msg"), "isDdl", "boolean")
                                                           & (F.schema_of_variant(_get(F.col("_msg"), "isDdl", "variant")) == "BOOLEAN"),
                                                           F.lit(False)))
    m = F.col("_msg")
    return flagged.select(*[c for c in df.columns], _get(m, "type", "string").alias("type"),
                          _get(m, "database", "string").alias("database"),
                          _get(m, "table", "string").alias("table"), _get(m, "sql", "string").alias("sql"))
