"""Totals for every day over facts that hold for a range of days.

A fact that holds for a year would count on 365 days.  Instead each range is
cut into at most a few blocks of 1, 2, 4, 8 ... days that start at a multiple
of their length.  Facts are added up per block, and a day's total is that of
the blocks that contain it, one of each length.  This also works for minimum
and maximum, which can't be kept by adding and taking away.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LEVELS = 22
# Days are counted from the year 1, so that none is negative; all up to the year 9999 fit.
FIRST_DAY = 719162
END = 1 << LEVELS


def day_number(day: Column) -> Column:
    return F.unix_date(day) + FIRST_DAY


def blocks_between(start: Column, end: Column) -> Column:
    """The blocks (``level``, ``block``) that together are the day numbers from ``start`` to before ``end``."""
    found = []
    for level in range(LEVELS + 1):
        low = F.shiftright(start + ((1 << level) - 1), level)
        high = F.shiftright(end, level)
        for block, odd in ((low, low), (high - 1, high)):
            found.append(F.when((low < high) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def blocks_with(day: Column) -> Column:
    """The blocks of every length that contain a day number."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright(day, level).alias("block"))
                     for level in range(LEVELS + 1)])
