"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tidemirror.functions.payload import decode_utf8, is_blank, WHITESPACE
from tidemirror.functions.convert import convert_value, field_state
from tidemirror.functions.order import RECORD_ORDER, record_order, newest

__all__ = ["decode_utf8", "is_blank", "WHITESPACE", "convert_value", "field_state",
           "RECORD_ORDER", "record_order", "newest"]
