"""Helpers shared by the text operators: bounded samples, folds and Arrow task functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % F.lit(folds)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones on every run: those whose hashed key is smallest.

    Meant for narrow tables of keys and labels; the wide columns are joined to
    the chosen keys afterwards.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(7)), F.col(key)).limit(limit)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int
) -> DataFrame:
    """Texts of a bounded, balanced sample of labelled documents outside the held-out fold.

    Returns ``(doc_id, label, text)`` with at most ``per_class`` rows for each
    of the labels 0 and 1.  The chosen keys are few by construction, so they are
    broadcast and the documents are not shuffled.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & (fold_of("doc_id", folds) != held_out)
    )
    chosen = bounded_sample(usable.where("label = 1"), "doc_id", per_class).unionByName(
        bounded_sample(usable.where("label = 0"), "doc_id", per_class)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def per_text(
    prepare: Callable[[], Callable[[str], tuple]], names: list[str], types: list[pa.DataType]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function for ``mapInArrow``: replaces the column ``text`` by computed columns.

    ``prepare`` runs once per task and returns the function that gets each text
    (NULL as the empty text) and returns one value per name.  All other columns
    pass through unchanged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            rows = [function(value.as_py() or "") for value in batch.column(at)]
            kept = [i for i in range(batch.num_columns) if i != at]
            made = zip(*rows, strict=True) if rows else ([] for _ in names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept]
                + [pa.array(values, kind) for values, kind in zip(made, types, strict=True)],
                names=[batch.schema.names[i] for i in kept] + names,
            )

    return run
