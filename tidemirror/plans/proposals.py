"""Specs proposed from the messages themselves, so that nobody writes schemas by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemirror.functions.convert import convert_value
from tidemirror.functions.fence import evaluate_once
from tidemirror.operators.envelope import explode_rows
from tidemirror.operators.typed import ROW_POSITION
from tidemirror.plans import common as c
from tidemirror.plans.tables import archive_messages, validate_specs
from tidemirror.session import new_run_dir
from tidemirror.sinks import write_parquet
from tidemirror.sources.records import read_records

# Column types from the narrowest; a value that fits one also fits those after it.
TYPES = ("INT", "BIGINT", "DECIMAL(38,9)")


def narrowest_type(value: Column) -> Column:
    """The place in ``TYPES`` of the first type that a VARIANT converts to, their number if none, null for JSON null."""
    fits = F.coalesce(*[F.when(convert_value(value, t).isNotNull(), F.lit(i)) for i, t in enumerate(TYPES)],
                      F.lit(len(TYPES)))
    return F.when(~F.is_variant_null(value), fits)


def key_names(message: Column) -> Column:
    """The texts in a parsed message's array ``pkNames``; empty where it has none."""
    names = F.try_variant_get(message, "$[0].pkNames", "array<variant>")
    texts = F.filter(names, lambda n: F.schema_of_variant(n) == "STRING")
    return F.coalesce(F.transform(texts, lambda n: F.try_variant_get(n, "$", "string")), F.array().cast("array<string>"))


def element_fields(messages: DataFrame) -> DataFrame:
    """Per data element its position, source table and ``fields``: each field's name and narrowest type.

    Values are reduced to their types here, so that later steps move little.
    """
    rows = explode_rows(messages.withColumn("key_names", key_names(F.col("_msg"))))
    fields = F.transform(F.map_entries("_row"),
                         lambda e: F.struct(e["key"].alias("field"), narrowest_type(e["value"]).alias("type")))
    return evaluate_once(rows, [*ROW_POSITION, "database", "table", "key_names"], fields=fields)


def field_types(elements: DataFrame, min_share: float) -> DataFrame:
    """Per source table and field: its column type, its place in the key, and how often it occurs.

    ``column_type`` is the narrowest type that at least ``min_share`` of the
    values other than null convert to, else STRING.
    """
    seen = F.transform("fields", lambda f: F.struct(f["field"].alias("field"), F.lit(True).alias("seen"), f["type"].alias("type"),
                                                    F.lit(None).cast("int").alias("place")))
    keys = F.transform("key_names", lambda n, i: F.struct(n.alias("field"), F.lit(False).alias("seen"),
                                                          F.lit(None).cast("int").alias("type"), i.alias("place")))
    fit = [f"_fit{i}" for i in range(len(TYPES))]
    # Counted per topic first, as the least of many texts would have Spark sort every field of every element.
    per_topic = (elements.select("database", "table", "topic", F.inline(F.concat(seen, keys)))
                 .groupBy("database", "table", "field", "topic")
                 .agg(F.count_if("seen").alias("present"), F.count("type").alias("filled"), F.min("place").alias("key_place"),
                      *[F.count_if(F.col("type") <= i).alias(n) for i, n in enumerate(fit)]))
    counted = (per_topic.groupBy("database", "table", "field")
               .agg(*[F.sum(n).alias(n) for n in ("present", "filled", *fit)], F.min("key_place").alias("key_place"),
                    F.min("topic").alias("topic"))
               .filter("present > 0"))
    fitting = [F.when((F.col("filled") > 0) & (F.col(f"_fit{i}") >= F.col("filled") * F.lit(min_share).cast("decimal(9,6)")), F.lit(t))
               for i, t in enumerate(TYPES)]
    return counted.select("database", "table", "field", F.coalesce(*fitting, F.lit("STRING")).alias("column_type"),
                          F.col("key_place").isNotNull().alias("is_key"), "present", "filled", "key_place", "topic")


def specs_of_fields(fields: DataFrame, salt_buckets: int = 10) -> DataFrame:
    """One proposed spec per source table, in the layout of ``table_specs``.

    Key columns come first, in the key's order, then the others by name.
    Targets are named ``ods.<table>``, or ``ods.<database>_<table>`` where
    several databases have that table.  Stored names are in upper case.
    """
    column = F.struct(F.coalesce("key_place", F.lit(2**31 - 1)).alias("place"), F.col("field").alias("name"), "column_type", "is_key")
    tables = fields.groupBy("database", "table").agg(F.sort_array(F.collect_list(column)).alias("columns"),
                                                     F.min("topic").alias("topic"))
    shared = tables.groupBy(F.col("table").alias("_table")).agg((F.count("*") > 1).alias("_shared"))
    name = F.when(F.col("_shared"), F.concat_ws("_", "database", "table")).otherwise(F.col("table"))
    return tables.join(shared, F.col("table") == F.col("_table")).select(
        F.concat(F.lit("ods."), name).alias("target_name"), F.col("database").alias("source_database"),
        F.col("table").alias("source_table"), "topic",
        F.transform(F.filter("columns", lambda x: x["is_key"]), lambda x: x["name"]).alias("key_columns"),
        F.array_join(F.transform("columns", lambda x: F.concat(x["name"], F.lit(":"), F.upper(x["name"]))), ",").alias("column_mapping"),
        F.array_join(F.transform("columns", lambda x: F.concat_ws(" ", x["name"], x["column_type"])), ", ").alias("schema_ddl"),
        F.lit(salt_buckets).alias("salt_buckets"))


def propose_table_specs(spark: SparkSession, folder: str, min_share: float = 0.95) -> DataFrame:
    """Propose a spec for every source table in the archive and the topics; its fields and their types.

    The specs are written to ``table_specs`` in the run folder, and what is
    wrong with them to ``problems``: a table whose messages name no key, for
    example, needs one before it can be mirrored.
    """
    archived = archive_messages(spark, folder)
    for name, kind in (("topic", "string"), ("partition", "int"), ("offset", "bigint")):
        archived = archived.withColumn(name, F.lit(None).cast(kind))
    elements = c.dedupe_rows(element_fields(c.messages(read_records(spark, folder)))).unionByName(element_fields(archived))
    root = new_run_dir(spark, "proposed-specs")
    fields = field_types(elements, min_share)
    fields = spark.read.schema(fields.schema).parquet(write_parquet(fields, f"{root}/fields"))
    specs = specs_of_fields(fields)
    specs = spark.read.schema(specs.schema).parquet(write_parquet(specs, f"{root}/table_specs"))
    write_parquet(validate_specs(specs).filter("NOT valid"), f"{root}/problems")
    return fields.drop("key_place", "topic")
