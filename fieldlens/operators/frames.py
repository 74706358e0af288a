"""Small DataFrame helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row, without a join.

    Each frame is padded with typed nulls to the union of the columns, the
    frames are unioned, and one global aggregation keeps each column's value.
    """
    types: dict[str, str] = {}
    for f in frames:
        for name, typ in f.dtypes:
            types.setdefault(name, typ)
    padded = [f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c)
                         for c, t in types.items()]) for f in frames]
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c in types])
