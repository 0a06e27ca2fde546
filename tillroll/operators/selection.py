"""Rows at given positions of several orderings, found by counting instead of sorting.

To split customers into five equal groups only four of them per ordering matter: those at
which a group ends.  Their keys are found by narrowing: every pass counts the rows in a few
hundred equal steps of the range where a wanted row lies and keeps the step that holds it.
All orderings share each pass, which shuffles only counts, so no ordering needs a sorted
or stored copy of the table.  Ties are settled by a second, unique column in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 512


@dataclass
class Wanted:
    """The row at ``position`` (from 0) among those with ``key`` from ``low`` to ``high``."""

    key: Column
    within: Column
    position: int
    low: int
    high: int


def _narrow(rows: DataFrame, wanted: Sequence[Wanted]) -> None:
    """Shrink the range of every wanted row to one value."""
    while open_ranges := [w for w in wanted if w.low < w.high]:
        steps = [-(-(w.high - w.low + 1) // STEPS) for w in open_ranges]
        places = [
            F.when(
                w.within & w.key.between(w.low, w.high),
                F.struct(F.lit(i).alias("i"), F.floor((w.key - F.lit(w.low)) / F.lit(step)).cast("int").alias("step")),
            )
            for i, (w, step) in enumerate(zip(open_ranges, steps, strict=True))
        ]
        # At most STEPS counts for each wanted row.
        found = rows.select(F.explode(F.array_compact(F.array(*places))).alias("at")).groupBy("at").count()
        counts = sorted((r["at"]["i"], r["at"]["step"], r["count"]) for r in found.collect())
        for i, (w, size) in enumerate(zip(open_ranges, steps, strict=True)):
            for _, step, count in (c for c in counts if c[0] == i):
                if w.position < count:
                    w.low, w.high = w.low + step * size, min(w.high, w.low + (step + 1) * size - 1)
                    break
                w.position -= count


def tile_starts(rows: int, tiles: int) -> list[int]:
    """Position of the first row of every tile but the first; tiles without rows are left out."""
    size, larger = divmod(rows, tiles)
    starts = [t * size + min(t, larger) for t in range(1, tiles)]
    return [s for s in starts if s < rows]


def with_tiles_by_selection(
    df: DataFrame, orders: dict[str, tuple[Column, bool]], unique: str, tiles: int
) -> DataFrame:
    """Add ``ntile(tiles)`` over several orderings of a stored table, exactly and in one pass.

    ``orders`` maps each new column to a whole number per row and whether it sorts ascending;
    ties are ordered by the column ``unique``, which holds a different whole number in each
    row.  Neither may be NULL.
    """
    keys = {name: (key if ascending else -key).cast("long") for name, (key, ascending) in orders.items()}
    ids = F.col(unique).cast("long")
    bounds = [f(k) for k in (*keys.values(), ids) for f in (F.min, F.max)]
    total, *ends = df.agg(F.count(F.lit(1)), *bounds).first()
    starts = tile_starts(total, tiles)
    cuts = {
        name: [Wanted(key, F.lit(True), s, ends[2 * i], ends[2 * i + 1]) for s in starts]
        for i, (name, key) in enumerate(keys.items())
    }
    _narrow(df, [w for found in cuts.values() for w in found])
    ties = {
        name: [Wanted(ids, keys[name] == F.lit(w.low), w.position, ends[-2], ends[-1]) for w in found]
        for name, found in cuts.items()
    }
    _narrow(df, [w for found in ties.values() for w in found])

    def tile(name: str) -> Column:
        reached = [
            (keys[name] > F.lit(cut.low)) | ((keys[name] == F.lit(cut.low)) & (ids >= F.lit(tie.low)))
            for cut, tie in zip(cuts[name], ties[name], strict=True)
        ]
        return sum((r.cast("int") for r in reached), F.lit(1)).cast("int")

    return df.withColumns({name: tile(name) for name in keys})
