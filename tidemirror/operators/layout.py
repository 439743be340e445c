"""Files in which a search by either of two columns reads little.

Both columns are cut into ranges of equal numbers of rows.  The bits of the
two range numbers are interleaved, and rows are sorted by the result, so rows
that are near in both columns share files and row groups, whose statistics
then let a filter on either column skip most of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def range_numbers(df: DataFrame, columns: list[Column], bits: int = 6) -> list[Column]:
    """For each numeric column the number of its range, from 0 to 2**bits - 1; nulls are in range 0.

    The borders are approximate quantiles: 2**bits numbers a column.
    """
    parts = 1 << bits
    shares = [k / parts for k in range(1, parts)]
    found = df.select(*[F.percentile_approx(c.cast("double"), shares, 10 * parts) for c in columns]).first()

    def number(column: Column, borders: list[float] | None) -> Column:
        reached = F.filter(F.array(*map(F.lit, sorted(set(borders or [])) or [0.0])), lambda b: b <= column.cast("double"))
        return F.coalesce(F.size(reached), F.lit(0))

    return [number(c, borders) for c, borders in zip(columns, found, strict=True)]


def interleaved(numbers: list[Column], bits: int = 6) -> Column:
    """One number with the bits of all numbers in turn."""
    n = len(numbers)
    parts = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * n + k)
             for k, number in enumerate(numbers) for bit in range(bits)]
    return reduce(lambda a, b: a + b, parts)


def write_interleaved(df: DataFrame, path: str, columns: list[Column], spread_by: list[str], files: int | None = None,
                      bits: int = 6) -> None:
    """Write ``df`` sorted by the interleaved ranges of ``columns``, in files of about equal size.

    Rows with equal ranges are told apart by ``spread_by``, so that one value
    of a column may fill many files.
    """
    place = interleaved(range_numbers(df, columns, bits), bits)
    rows = df.withColumn("_place", place)
    order = ["_place", *spread_by]
    ranged = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).drop("_place").write.parquet(path)
