"""Fingerprints of texts by context-triggered piecewise hashing.

A rolling hash over eight bytes decides where a text is cut, so the cuts move with
the content and an edit changes only the pieces it touches.  Each piece becomes
one symbol of a signature.  A fingerprint holds the signatures for cuts that are
on average ``2**k`` and ``2**(k+1)`` bytes apart, so texts whose lengths differ up
to about twofold still have a common cut distance to be compared at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from pyspark.sql.window import Window

from tillroll.sources.tables import read_named

FEWEST_CUTS = 32
MOST_SYMBOLS = 96
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """Mixed hash of the eight bytes up to each position."""
    window = data.astype(np.uint32)
    for step, factor in ((1, 0x01000193), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        shifted = window[:-step] * np.uint32(factor)
        window[step:] += shifted
    window *= np.uint32(0x9E3779B1)
    window ^= window >> np.uint32(15)
    window *= np.uint32(0x2C1B3C6D)
    window ^= window >> np.uint32(13)
    return window


def _signature(window: np.ndarray, ends: np.ndarray) -> str:
    """Two characters for each piece; the last symbol covers all that is left."""
    starts = np.concatenate(([0], ends + 1))
    starts = starts[starts < len(window)][:MOST_SYMBOLS]
    pieces = np.add.reduceat(window, starts, dtype=np.uint32) * np.uint32(0x9E3779B1)
    pieces = (pieces >> np.uint32(20)).tolist()
    return "".join([ALPHABET[p >> 6] + ALPHABET[p & 63] for p in pieces])


def fingerprint(text: str | None) -> str:
    """``k:signature:coarser signature``; equal texts have equal ones, and NULL counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return "0::"
    window = _rolling(data)
    level = max(0, (len(data) // (FEWEST_CUTS // 2)).bit_length() - 1)
    while True:
        ends = np.flatnonzero(window & np.uint32((1 << level) - 1) == 0)
        if len(ends) >= FEWEST_CUTS or level == 0:
            break
        level -= 1
    coarser = ends[window[ends] & np.uint32((2 << level) - 1) == 0]
    return f"{level}:{_signature(window, ends)}:{_signature(window, coarser)}"


def _alike(a: str, b: str) -> float:
    """1 minus the edit distance (insertions and deletions) over the total number of symbols."""
    x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    if not x or not y:
        return float(not x and not y)
    places: dict[str, int] = {}
    for i, symbol in enumerate(x):
        places[symbol] = places.get(symbol, 0) | 1 << i
    row = full = (1 << len(x)) - 1
    for symbol in y:
        same = row & places.get(symbol, 0)
        if same:
            row = (row + same | row - same) & full
    common = len(x) - row.bit_count()
    return 2 * common / (len(x) + len(y))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 0 where they have no cut distance in common."""
    if a == b:
        return 1.0
    (k, fine_a, coarse_a), (m, fine_b, coarse_b) = a.split(":"), b.split(":")
    if k == m:
        return max(_alike(fine_a, fine_b), _alike(coarse_a, coarse_b))
    if int(k) + 1 == int(m):
        return _alike(coarse_a, fine_b)
    if int(m) + 1 == int(k):
        return _alike(fine_a, coarse_b)
    return 0.0


@F.pandas_udf(StringType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    return text.map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``docs`` with the given columns of the next row, as ``next_<column>``.

    Rows follow in descending ``doc_id``, NULL last; after the last comes the
    first.  The rows are cut into ranges of ids, and the first row of each range
    is also given to the range before it, so every row meets its successor
    without one task holding them all.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 10 * parts), F.max("doc_id")).first()
    cuts = sorted({*(found[0] or []), found[1]} - {None})
    upper = F.array(*(F.lit(c) for c in cuts)).cast("array<long>")
    own = F.coalesce(F.size(F.filter(upper, lambda c: c < F.col("doc_id"))), F.lit(0))
    first = F.coalesce(F.array_contains(upper, F.col("doc_id")), F.lit(not cuts))
    placed = docs.withColumn("range", own).select(
        "*",
        F.explode(
            F.when(first, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        ).alias("guest"),
    )
    wraps = F.col("guest") & (F.col("range") >= len(cuts) - 1)
    placed = placed.withColumn("after_all", wraps).withColumn(
        "range",
        F.when(wraps, 0).otherwise(F.col("range") + F.col("guest").cast("int")),
    )
    order = Window.partitionBy("range").orderBy(
        "after_all", F.col("doc_id").desc_nulls_last(), "guest", *columns
    )
    return (
        placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
        .where(~F.col("guest"))
        .drop("range", "guest", "after_all")
    )


def edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as many characters from the start of another."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with how alike they are.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``.  The last third of each text is replaced by the
    start of the next document's; ``near_next`` compares with that document.  A
    single document is its own next one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "fingerprint", fingerprint_of("text")
    )
    changed = with_next(texts, ["fingerprint", "text"]).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "fingerprint",
        "next_fingerprint",
        edited(F.col("text"), F.col("next_text")).alias("edited"),
    )
    return changed.withColumn("edited_fingerprint", fingerprint_of("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_of("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Piecewise-hash fingerprints of every document, tested against an edited copy and the next one."""
    return edit_report(read_named(spark, root, "documents"))
