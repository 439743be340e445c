"""Daily closing balances of ledger accounts, corrected when changes arrive late.

Layout below the ``root`` folder, one folder per batch in each::

    lines/      newest change of every ledger line and day in the batch
    moves/      lines that enter or leave an account on a day, compared with what earlier batches knew
    closings/   new figures of the accounts and days that the batch changes

A day's table holds the lines as the records until the end of that day leave
them.  Their order is that of the log, so a record that was produced earlier
but has a later place in the log corrects all days from its own on.  A batch
that runs again replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemirror.functions.order import newest, record_order, utc_date
from tidemirror.operators.day_ranges import END, blocks_between, blocks_with, day_number
from tidemirror.operators.envelope import explode_rows, parse_messages, with_payload
from tidemirror.operators.typed import accepted, typed_rows
from tidemirror.sinks import read_or_empty, write_parquet
from tidemirror.spec import TableSpec

GROUP = ["account", "currency"]
FIGURES = ["lines", "balance", "smallest", "largest"]
LINE = "struct<is_deleted:boolean, account:string, currency:string, amount:decimal(38,9)>"
ORDER = "struct<src:int, file_name:string, line_no:bigint, offset:bigint, pos:int, partition:int, topic:string>"
MOVES = "account string, currency string, amount decimal(38,9), day date, n bigint, total decimal(38,9), batch_id bigint"
CLOSINGS = ("day date, account string, currency string, lines bigint, balance decimal(38,9), smallest decimal(38,9), "
            "largest decimal(38,9), batch_id bigint")


def same_group(a: str, b: str) -> Column:
    """Whether rows of the aliases ``a`` and ``b`` are of one account and currency; null equals null."""
    return F.col(f"{a}.account").eqNullSafe(F.col(f"{b}.account")) & F.col(f"{a}.currency").eqNullSafe(F.col(f"{b}.currency"))


class DayClosings:
    """``foreachBatch`` sink that keeps the closings of a ledger's lines."""

    def __init__(self, spec: TableSpec, root: str):
        self.spec, self.root = spec, root.rstrip("/")
        self.keys = list(spec.key_columns)

    def _stored(self, spark: SparkSession, name: str) -> DataFrame:
        keys = ", ".join(f"`{k}` {t}" for k, t in self.spec.columns if k in self.keys)
        schema = {"lines": f"{keys}, day date, _order {ORDER}, line {LINE}, batch_id bigint", "moves": MOVES,
                  "closings": CLOSINGS}[name]
        return read_or_empty(spark, schema, f"{self.root}/{name}")

    def _newest(self, changes: DataFrame) -> DataFrame:
        """The newest of ``changes`` for each line and day."""
        return (changes.groupBy(*self.keys, "day").agg(newest("_order", F.struct("_order", "line")).alias("_n"))
                .select(*self.keys, "day", "_n.*"))

    def _moves(self, changes: DataFrame, sign: int) -> DataFrame:
        """Lines that enter (``n`` 1) or leave (-1) an account, by day; with ``sign`` -1 the reverse."""
        days = Window.partitionBy(*self.keys).orderBy("day")
        # A line has at most one row a day here.
        state = (self._newest(changes)
                 .withColumn("now", F.max(F.struct("_order", "line")).over(days.rowsBetween(Window.unboundedPreceding, 0))["line"])
                 .withColumn("before", F.lag("now").over(days)))
        both = F.array(F.struct(F.lit(-sign).alias("n"), F.col("before").alias("line")),
                       F.struct(F.lit(sign).alias("n"), F.col("now").alias("line")))
        return (state.filter(~F.col("now").eqNullSafe(F.col("before"))).select("day", F.inline(both))
                .filter("NOT line.is_deleted").select("line.account", "line.currency", "line.amount", "day", "n"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = typed_rows(explode_rows(parse_messages(with_payload(batch))), self.spec, keep=["timestamp"])
        changes = accepted(rows).select(*self.keys, utc_date("timestamp").alias("day"), record_order().alias("_order"),
                                        F.struct("is_deleted", *GROUP, "amount").alias("line"))
        write_parquet(self._newest(changes), f"{self.root}/lines/batch_id={batch_id}")
        lines = self._stored(spark, "lines").filter(F.col("batch_id") <= batch_id)
        lines = lines.join(lines.filter(F.col("batch_id") == batch_id).select(*self.keys).distinct(), self.keys, "left_semi")
        moves = (self._moves(lines, 1).unionByName(self._moves(lines.filter(F.col("batch_id") < batch_id), -1))
                 .groupBy(*GROUP, "amount", "day")
                 .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("n") < 0, -F.col("amount")).otherwise(F.col("amount"))).alias("total"))
                 .filter("n <> 0"))
        write_parquet(moves, f"{self.root}/moves/batch_id={batch_id}")
        write_parquet(self._closings(spark, batch_id), f"{self.root}/closings/batch_id={batch_id}")

    def _closings(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Figures of every account that the batch changes, for its days with moves from the first changed day on."""
        stored = self._stored(spark, "moves").filter(F.col("batch_id") <= batch_id)
        changed = stored.filter(F.col("batch_id") == batch_id).groupBy(*GROUP).agg(F.min("day").alias("since"))
        moves = (stored.alias("m").join(changed.alias("c"), same_group("m", "c")).select("m.*", "c.since")
                 .groupBy(*GROUP, "amount", "day", "since").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
        # How many lines of an account have one amount, from each day on which that changes.
        days = Window.partitionBy(*GROUP, "amount").orderBy("day")
        held = (moves.withColumn("until", F.coalesce(day_number(F.lead("day").over(days)), F.lit(END)))
                .withColumn("n", F.sum("n").over(days)).withColumn("total", F.sum("total").over(days)).filter("n > 0"))
        blocks = (held.select(*GROUP, "amount", "n", "total", F.inline(blocks_between(day_number(F.col("day")), F.col("until"))))
                  .groupBy(*GROUP, "level", "block")
                  .agg(F.sum("n").alias("lines"), F.sum("total").alias("balance"), F.min("amount").alias("smallest"),
                       F.max("amount").alias("largest")))
        asked = (moves.filter("day >= since").select(*GROUP, "day").distinct()
                 .select(*GROUP, "day", F.inline(blocks_with(day_number(F.col("day"))))))
        same_block = (F.col("a.level") == F.col("b.level")) & (F.col("a.block") == F.col("b.block"))
        return (asked.alias("a").join(blocks.alias("b"), same_group("a", "b") & same_block, "left")
                .groupBy("a.day", "a.account", "a.currency")
                .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.sum("balance").alias("balance"),
                     F.min("smallest").alias("smallest"), F.max("largest").alias("largest")))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per day with ledger changes, account and currency that has lines at the end of that day."""
        calendar = self._stored(spark, "lines").select("day").distinct()
        last = calendar.agg(F.max("day")).first()[0]
        current = (self._stored(spark, "closings").groupBy("day", *GROUP)
                   .agg(F.max(F.struct("batch_id", *FIGURES)).alias("_n")).select("day", *GROUP, *[f"_n.{f}" for f in FIGURES]))
        # Figures hold until the account's next ones.
        following = F.lead("day").over(Window.partitionBy(*GROUP).orderBy("day"))
        until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
        return (current.withColumn("until", until).filter("lines > 0")
                .withColumn("day", F.explode(F.sequence("day", "until")))
                .join(calendar, "day", "left_semi").select("day", *GROUP, *FIGURES))
