"""Helpers shared by the training-data operators: stored intermediate tables
and joins that broadcast only after looking at the size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import new_run_dir

#: Rows up to which a table is small: a lookup is sent to every executor, and grouping takes one task.
#: Such tables hold a few numbers a row: at most some 10 MB.
BROADCAST_ROWS = 250_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    The work before it runs once and survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(table: DataFrame) -> DataFrame:
    """A stored ``table`` of a few numbers a row, for grouping: a small one in one partition, which needs no shuffle.

    Store what is made of it before any larger work, which would else stay in that partition.
    """
    return table.coalesce(1) if table.count() <= BROADCAST_ROWS else table


def lookup_join(df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a stored ``lookup`` table whose ``keys`` are unique; NULL keys match NULL.

    The lookup is counted first: a small one is broadcast, so that a hot key of
    ``df`` stays where it is; a larger one is joined by shuffling, where adaptive
    execution splits hot keys.
    """
    renamed = lookup.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            *[c for c in lookup.columns if c not in keys])
    if lookup.count() <= BROADCAST_ROWS:
        renamed = F.broadcast(renamed)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return df.join(renamed, same, how).drop(*[f"_k_{k}" for k in keys])
