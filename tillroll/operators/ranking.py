"""Exact global ranking and tiling without moving all rows to one partition.

A window with an ``ORDER BY`` but no ``PARTITION BY`` makes Spark gather the whole
input into a single task.  The operators here give the same numbers with the
work spread over ranges of the ordering key:

1. Every row gets a composite sort key (optional partition columns, then the
   ordering columns, descending ones negated), and Spark range-partitions the
   rows on it.  The rows are stored with the number of their range, so the
   ranges stay fixed from here on.
2. Rows are counted per range.  The small table of counts gives each range its
   offset: the number of rows in earlier ranges of the same partition.
3. ``row_number`` runs within each range; offset plus row number is the exact
   global position.

The ranges cover the whole key including its tie-breaker, so a value shared by a
third of all rows is still spread over many tasks.  Dense ranks are computed
over the distinct keys, which removes ties before ranking.  Inputs of every size
take this path; Spark decides the number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize, run_dir

Order = Sequence[tuple[str, bool]]

_KEY = "__sort_key"
_RANGE = "__range"
_OFFSET = "__offset"
_GROUP_ROWS = "__group_rows"
_ROWS = "__rows"


def _key_struct(order: Order, partition_by: Sequence[str]) -> Column:
    fields = [F.col(p).alias(f"p{i}") for i, p in enumerate(partition_by)]
    for i, (name, ascending) in enumerate(order):
        c = F.col(name)
        fields.append((c if ascending else -c).alias(f"k{i}"))
    return F.struct(*fields)


def with_positions(
    df: DataFrame,
    order: Order,
    name: str = "position",
    partition_by: Sequence[str] = (),
    group_rows: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add the zero-based position of each row in ``order`` within ``partition_by``.

    ``order`` lists ``(column, ascending)`` pairs and must be a total order of the
    rows (end it with a unique column), with no NULL values.  Descending
    columns must be numeric.  With ``group_rows`` the row count of each
    partition is added under that name.  ``ranges`` fixes the number of ranges;
    by default it follows the session's shuffle settings.
    """
    partition_by = list(partition_by)
    keyed = df.withColumn(_KEY, _key_struct(order, partition_by))
    spread = keyed.repartitionByRange(ranges, _KEY) if ranges else keyed.repartitionByRange(_KEY)
    folder = run_dir(df.sparkSession, "ranking")
    stored = materialize(spread.withColumn(_RANGE, F.spark_partition_id()), f"{folder}/rows")
    earlier = Window.partitionBy(*partition_by).orderBy(_RANGE)
    offsets = materialize(
        stored.groupBy(*partition_by, _RANGE)
        .agg(F.count(F.lit(1)).alias(_ROWS))
        .select(
            *partition_by,
            _RANGE,
            (F.sum(_ROWS).over(earlier) - F.col(_ROWS)).alias(_OFFSET),
            F.sum(_ROWS).over(Window.partitionBy(*partition_by)).alias(_GROUP_ROWS),
        ),
        f"{folder}/offsets",
    )
    within = Window.partitionBy(*partition_by, _RANGE).orderBy(_KEY)
    out = stored.join(offsets, [*partition_by, _RANGE]).withColumn(
        name, F.col(_OFFSET) + F.row_number().over(within) - F.lit(1)
    )
    if group_rows:
        out = out.withColumnRenamed(_GROUP_ROWS, group_rows)
    return out.drop(_KEY, _RANGE, _OFFSET, _GROUP_ROWS)


def tile_of(position: Column, rows: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a zero-based position among ``rows`` rows.

    The first ``rows mod tiles`` tiles hold one row more than the others.
    """
    q = F.floor(rows / F.lit(tiles)).cast("long")
    r = (rows % F.lit(tiles)).cast("long")
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / F.nullif(q, F.lit(0))) + 1)
        .cast("int")
    )


def with_tiles(
    df: DataFrame,
    order: Order,
    tiles: int,
    name: str,
    partition_by: Sequence[str] = (),
    **kwargs,
) -> DataFrame:
    """Add ``ntile(tiles)`` over ``order`` within ``partition_by``, exact and distributed."""
    pos, n = f"__{name}_pos", f"__{name}_n"
    placed = with_positions(df, order, pos, partition_by, group_rows=n, **kwargs)
    return placed.withColumn(name, tile_of(F.col(pos), F.col(n), tiles)).drop(pos, n)


def with_dense_rank(
    df: DataFrame,
    order: Order,
    name: str,
    partition_by: Sequence[str] = (),
    **kwargs,
) -> DataFrame:
    """Add a dense rank (from 1) over ``order`` within ``partition_by``.

    Ties share a rank.  Ranks are computed on the distinct keys and joined back,
    so a key shared by many rows is ranked once.
    """
    cols = [*partition_by, *(c for c, _ in order)]
    keys = df.select(*cols).distinct()
    pos = f"__{name}_pos"
    ranked = with_positions(keys, order, pos, partition_by, **kwargs)
    ranked = ranked.select(*cols, (F.col(pos) + 1).cast("int").alias(name))
    return df.join(ranked, cols)


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    Spark plans this as a per-partition top-``n`` followed by a merge of at most
    ``n`` rows per partition, so no task sees more than that.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
