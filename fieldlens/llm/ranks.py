"""Gapless numbering of rows within groups, whatever the size of a group, and names for added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each group is numbered in so many parts, so that no task holds a whole group.
PARTS = 1024


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(rows: DataFrame, groups: list[str], keys: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each combination of ``groups``.

    Rows are split into parts by a hash of ``keys``.  Each part is numbered by
    itself and then moved up by the number of rows in the parts before it, which
    takes a count per group and part only.  ``keys`` should tell rows apart: rows
    with equal keys fall into one part.  Groups may be null.
    """
    part, before, within = f"{name}_part", f"{name}_before", f"{name}_within"
    rows = rows.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, part).count()
              .withColumn(before, F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count"))
    numbered = rows.withColumn(
        within, F.row_number().over(Window.partitionBy(*groups, part).orderBy(*keys)) - 1)
    same = [numbered[g].eqNullSafe(starts[g]) for g in [*groups, part]]
    kept = [numbered[c] for c in rows.columns if c != part]
    return numbered.join(starts, on=same).select(
        *kept, (starts[before] + numbered[within]).cast("long").alias(name))
