"""Typed values from JSON row images.

A row image is parsed once into a map from field name to VARIANT, which keeps
JSON numbers exact (a DECIMAL(38,9) amount never passes through a double).
The conversion rules per target type are:

* INT / BIGINT: a JSON integer, or a string of an optional sign and digits
  with outer white space ignored, inside the type's range.
* DECIMAL(p,s): a JSON number, or a string of an optional sign, digits and an
  optional point, with at most ``s`` decimals; white space around a string is
  ignored.  The parser keeps numbers with an exponent or more than 38 digits
  as doubles.  They convert if they have at most 15 significant digits, which
  a double holds exactly.
* STRING: a JSON string as given (no trimming), or a JSON number's text.
* BOOLEAN: a JSON boolean, or the strings true / false.
* DOUBLE: a JSON number, or a numeric string.
* DATE / TIMESTAMP: strings ``yyyy-MM-dd`` / ``yyyy-MM-dd HH:mm:ss`` (UTC).

Anything else does not convert.  An absent field and a JSON null both give
SQL NULL and are not conversion failures.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from tidemirror.spec import spark_type

_WS = "[ \\t\\n\\r\\f\\u000b]*"
_INT_TEXT = f"^{_WS}[+-]?[0-9]+{_WS}$"
_FLOAT_TEXT = f"^{_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}$"
_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$")
_TRIM = " \t\n\r\f\u000b"


def field_state(v: Column) -> Column:
    """'absent', 'null' or 'present' for a VARIANT field looked up in a map."""
    return (F.when(v.isNull(), F.lit("absent"))
            .when(F.is_variant_null(v), F.lit("null"))
            .otherwise(F.lit("present")))


def _decimal_text(scale: int) -> str:
    frac = f"(\\.[0-9]{{0,{scale}}})?" if scale > 0 else "(\\.)?"
    return f"^{_WS}[+-]?[0-9]+{frac}{_WS}$"


def _exact_decimal(number: Column, target: str) -> Column:
    """A double as a decimal, if neither has lost a digit of what was written; else NULL."""
    text = number.cast("string")
    digits = F.btrim(F.regexp_replace(text, "[Ee].*|[.-]", ""), F.lit("0"))
    value = text.try_cast(target)
    return F.when((F.length(digits) <= 15) & (value.cast("double") == number), value)


def convert_value(v: Column, spec_type: str) -> Column:
    """Convert a VARIANT value to ``spec_type``; NULL when it doesn't convert.

    Callers tell a failed conversion from a NULL value with
    :func:`field_state`: a present value that converts to NULL failed.
    """
    vtype = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    trimmed = F.btrim(text, F.lit(_TRIM))
    is_int = vtype == F.lit("BIGINT")
    is_num = is_int | vtype.startswith("DECIMAL") | (vtype == F.lit("DOUBLE"))
    is_str = vtype == F.lit("STRING")
    target = spark_type(spec_type)
    if spec_type in ("INT", "BIGINT"):
        return (F.when(is_int, F.try_variant_get(v, "$", target))
                .when(is_str & text.rlike(_INT_TEXT), trimmed.try_cast(target)))
    m = _DECIMAL.match(spec_type)
    if m:
        scale = int(m.group(2))
        written = F.when(is_str, trimmed).when(is_num & (vtype != F.lit("DOUBLE")), F.to_json(v))
        return (F.when(vtype == F.lit("DOUBLE"), _exact_decimal(F.try_variant_get(v, "$", "double"), target))
                .when(written.rlike(_decimal_text(scale)), written.try_cast(target)))
    if spec_type == "STRING":
        return F.when(is_str, text).when(is_num, F.to_json(v))
    if spec_type == "BOOLEAN":
        low = F.lower(trimmed)
        return (F.when(vtype == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
                .when(is_str & low.isin("true", "false"), low == F.lit("true")))
    if spec_type == "DOUBLE":
        return (F.when(is_num, F.try_variant_get(v, "$", "double"))
                .when(is_str & text.rlike(_FLOAT_TEXT), trimmed.try_cast("double")))
    if spec_type == "DATE":
        return F.when(is_str, F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd")).cast("date"))
    if spec_type == "TIMESTAMP":
        return F.when(is_str, F.try_to_timestamp(F.concat(trimmed, F.lit("Z")),
                                                 F.lit("yyyy-MM-dd HH:mm:ssX")))
    raise ValueError(f"unsupported column type {spec_type!r}")
