"""Changes of a row's key.

An UPDATE message may carry ``old``, an array with the former values of the
columns that each element of ``data`` changed.  Where a key column is among
them, the row used to live under another key.  Such a change removes the
former key's row and stores the new image under its own key, both at its own
log position, so newer changes of the former key still bring that key back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidemirror.functions.convert import convert_value
from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import explode_rows
from tidemirror.operators.typed import accepted, typed_rows
from tidemirror.spec import TableSpec, spark_type

FORMER = "_former"


def rows_with_former_values(messages: DataFrame) -> DataFrame:
    """Row images of parsed messages, each with its former values as a map in ``_former``.

    The map is null where the message is no UPDATE or has none for the row.
    """
    former = F.when(F.col("type") == "UPDATE", F.try_variant_get("_msg", "$[0]['old']", "array<variant>"))
    rows = explode_rows(messages.withColumn(FORMER, former))
    return rows.withColumn(FORMER, F.try_variant_get(F.get(FORMER, F.col("pos")), "$", "map<string,variant>"))


def changes_of_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted changes of one target, and a delete for each former key that a row has left.

    ``rows`` comes from :func:`rows_with_former_values`.  Former values that
    are null or don't convert count as unchanged.
    """
    typed = accepted(typed_rows(rows, spec, keep=[FORMER])).withColumn("_order", record_order())
    former = {k: F.coalesce(convert_value(F.col(FORMER)[k], spec.type_of(k)).cast(spark_type(spec.type_of(k))), F.col(k))
              for k in spec.key_columns}
    moved = reduce(lambda a, b: a | b, [former[k] != F.col(k) for k in spec.key_columns])
    left = typed.filter(F.col(FORMER).isNotNull() & moved).select(
        *[former[k].alias(k) for k in spec.key_columns],
        *[F.lit(None).cast(spark_type(spec.type_of(v))).alias(v) for v in spec.value_columns],
        F.lit(True).alias("is_deleted"), "_order")
    return typed.select(*spec.key_columns, *spec.value_columns, "is_deleted", "_order").unionByName(left)
