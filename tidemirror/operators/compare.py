"""Find and mend the differences between two copies of a table.

Both copies are stored in buckets by key hash.  Each bucket has a digest that
does not depend on the order of its rows, and buckets have digests in groups.
Only groups that differ are looked into, and only the rows of differing
buckets are read in full.  A repair writes these buckets anew and then a list
that makes readers use them; nothing that is in use is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemirror.operators.typed import key_text
from tidemirror.sinks import read_or_empty
from tidemirror.spec import TableSpec

BUCKET = "_bucket"
DIGEST_SCHEMA = f"{BUCKET} int, rows bigint, one bigint, other bigint, version int"

REPORT_SCHEMA = "target_name string, key_text string, repair string, wrong_columns array<string>"


def store_copy(table: DataFrame, spec: TableSpec, path: str, buckets: int = 256) -> None:
    """Write a new copy of a target in buckets, with a digest of each."""
    bucket = F.pmod(F.xxhash64(*spec.key_columns), F.lit(buckets)).cast("int")
    _write_version(table.select(*spec.column_names, bucket.alias(BUCKET)), spec, path, 0)


def _write_version(rows: DataFrame, spec: TableSpec, path: str, version: int, kept: DataFrame | None = None) -> None:
    """Add files for some buckets, then the list that makes readers use them."""
    files = f"{path}/rows/version={version}"
    rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(files)
    written = read_or_empty(rows.sparkSession, f"{spec.spark_schema()}, {BUCKET} int", files)
    # A row of no bucket makes the list exist even if the copy is empty.
    mark = rows.sparkSession.range(1).select(F.lit(-1).alias(BUCKET), *[F.lit(0).cast("bigint").alias(c)
                                                                       for c in ("rows", "one", "other")])
    listed = digests(written).unionByName(mark).withColumn("version", F.lit(version))
    (listed if kept is None else listed.unionByName(kept)).write.mode("overwrite").parquet(f"{path}/digests/v={version}")


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """The digest of each bucket that has rows, and the version that holds it."""
    listed = spark.read.schema(f"{DIGEST_SCHEMA}, v int").parquet(f"{path}/digests")
    return listed.filter((F.col("v") == listed.agg(F.max("v")).first()[0]) & (F.col(BUCKET) >= 0)).drop("v")


def read_copy(spark: SparkSession, spec: TableSpec, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a stored copy, or of some of its buckets, with their bucket."""
    versions: dict[int, list[int]] = {}
    for bucket, version in stored_digests(spark, path).select(BUCKET, "version").collect():
        if buckets is None or bucket in buckets:
            versions.setdefault(version, []).append(bucket)
    wanted = F.lit(False)
    for version, held in versions.items():
        wanted = wanted | (F.col("version") == version) & F.col(BUCKET).isin(held)
    return (read_or_empty(spark, f"{spec.spark_schema()}, version int, {BUCKET} int", f"{path}/rows")
            .filter(wanted).drop("version"))


def digests(rows: DataFrame) -> DataFrame:
    """Number of rows and two independent hashes of each bucket."""
    names = [c for c in rows.columns if c != BUCKET]
    # The place of nulls must count, which hashes alone leave out.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    return rows.groupBy(BUCKET).agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*names, nulls)).alias("one"),
                                    F.bit_xor(F.xxhash64(nulls, F.lit("other"), *names)).alias("other"))


def differing_buckets(spark: SparkSession, one: str, other: str, group: int = 16) -> list[int]:
    """Buckets in which two stored copies differ."""
    copies = [stored_digests(spark, path) for path in (one, other)]

    def differing(tables: list[DataFrame], key: str) -> DataFrame:
        (a, b), values = tables, ["rows", "one", "other"]
        joined = a.select(key, F.struct(*values).alias("a")).join(b.select(key, F.struct(*values).alias("b")), key, "full")
        return joined.filter(~F.col("a").eqNullSafe(F.col("b"))).select(key)

    grouped = [t.withColumn("group", F.floor(F.col(BUCKET) / group)) for t in copies]
    tops = [t.groupBy("group").agg(F.sum("rows").alias("rows"), F.bit_xor(F.xxhash64(BUCKET, "one")).alias("one"),
                                   F.bit_xor(F.xxhash64(BUCKET, "other")).alias("other")) for t in grouped]
    wanted = differing(tops, "group")
    return [r[0] for r in differing([t.join(wanted, "group", "left_semi") for t in grouped], BUCKET).collect()]


def differences(right: DataFrame, live: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key whose rows differ: ``key_text``, ``repair`` and ``wrong_columns``.

    ``repair`` is what the live copy needs: 'insert', 'delete' or 'update'.
    """
    keys, values = list(spec.key_columns), spec.value_columns

    def packed(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, F.struct(F.lit(True).alias("here"), *values).alias(name))

    both = packed(right, "r").join(packed(live, "l"), keys, "full")
    wrong = F.array_compact(F.array(*[F.when(~F.col("r")[v].eqNullSafe(F.col("l")[v]), v) for v in values]))
    repair = F.when(F.col("l").isNull(), "insert").when(F.col("r").isNull(), "delete").when(F.size("_wrong") > 0, "update")
    return (both.withColumn("_wrong", wrong)
            .select(F.lit(spec.target_name).alias("target_name"), key_text(spec).alias("key_text"), repair.alias("repair"),
                    F.when(repair == "update", F.col("_wrong")).alias("wrong_columns"))
            .filter("repair IS NOT NULL"))


def repair_copy(spark: SparkSession, spec: TableSpec, right: str, live: str, report: str) -> DataFrame:
    """Mend the live copy where it differs from the right one, and return what was wrong.

    The differences are stored in ``report`` before anything is changed.
    """
    found = differing_buckets(spark, right, live)
    rows = [read_copy(spark, spec, path, found) for path in (right, live)]
    differences(*rows, spec).write.mode("overwrite").parquet(report)
    if found:
        listed = stored_digests(spark, live)
        version = spark.read.parquet(f"{live}/digests").agg(F.max("v")).first()[0] + 1
        _write_version(rows[0], spec, live, version, listed.filter(~F.col(BUCKET).isin(found)))
    return spark.read.schema(REPORT_SCHEMA).parquet(report)
