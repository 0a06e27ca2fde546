"""Passages that occur more than once, found byte by byte and removed.

Every byte covered by a string of ``length`` bytes that also starts anywhere else goes,
in the same document or another one.  The strings (windows) are sorted into groups by
radix passes, most significant digit first, that stop at ``length`` bytes: windows still
together after the last pass are equal.

* **First digit: an anchor.**  Of the 58-byte grams inside a window, the one with the
  smallest hash is its anchor.  Equal windows have equal anchors at the same place, so
  the windows of a text fall into runs that share one anchor, about one run per 170
  bytes, and a run is one row.  A run whose anchor occurs nowhere else holds no repeated
  window and leaves.
* **Shortcut.**  Two runs equal in their whole text, from the first window's start to
  the last one's end, are repeated throughout and need no further pass.
* **Further digits.**  The other runs, mostly those where a repeated passage begins or
  ends, are cut by the distance between window and anchor into parts of 19, then of one
  window.  The digit of a part is the text that all its windows share; for a part of one
  window that is the window itself.

Each pass counts digits with map-side aggregation and joins the counts back, so an anchor
found in a third of all documents neither meets in one task nor makes pairs.  From each
set of equal runs one goes on to the next pass, as the partner of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

LENGTH = 400
GRAM = 58
#: Windows per part in the second pass; the third takes single windows.
PART = 19
#: Texts are searched in pieces of this many bytes, which overlap by a window.
PIECE = 1 << 22
ODD = 0x9E3779B97F4A7C15
BATCH_ROWS = 50_000

#: Where a run or part lies: its text, first and last window start, and its anchor.
PLACE = ["text_key", "first", "last", "anchor"]
RUN_SCHEMA = "text_key long, first int, last int, anchor int, digit long, whole long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in three passes whatever the width."""
    count = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + count]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    return np.minimum(ahead, behind)


class Anchors:
    """Cuts the windows of a text into runs that share an anchor."""

    def __init__(self, length: int, gram: int) -> None:
        self.length, self.gram, self.powers = length, gram, np.ones((2, 1), dtype=np.uint64)
        self.values = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash of every gram, from running sums of a polynomial modulo 2**64."""
        size = len(data)
        if self.powers.shape[1] < size:
            steps = np.array([[ODD], [pow(ODD, -1, 2**64)]], dtype=np.uint64)
            self.powers = np.cumprod(np.repeat(steps, min(PIECE, 2 * size), axis=1), axis=1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[0, :size], out=sums[1:])
        grams = size - self.gram + 1
        hashes = (sums[self.gram :] - sums[:grams]) * self.powers[1, :grams]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(32))

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """First and last window start, anchor and the anchor's hash of each run."""
        step = PIECE - self.length + 1
        for start in range(0, len(text) - self.length + 1, step):
            data = np.frombuffer(text, np.uint8, min(PIECE, len(text) - start), start)
            hashes = self._gram_hashes(data)
            # The low bits hold the place, so the minimum also tells where it is, ties leftmost.
            low = np.uint64(PIECE - 1)
            placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
            anchor = (sliding_min(placed, self.length - self.gram + 1) & low).astype(np.int64)
            ends = np.flatnonzero(np.diff(anchor, append=-1))
            starts = np.concatenate([[0], ends[:-1] + 1])
            at = anchor[ends]
            yield from zip(
                (starts + start).tolist(),
                (ends + start).tolist(),
                (at + start).tolist(),
                hashes[at].view(np.int64).tolist(),
                strict=True,
            )


def digest(text: bytes, seed: int) -> int:
    """64-bit hash of a text as a signed integer."""
    return xxhash.xxh3_64_intdigest(text, seed) - (1 << 63)


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as Arrow batches of bounded size."""
    while part := list(islice(rows, BATCH_ROWS)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )


RUN_ROWS = pa.schema(
    [("text_key", pa.int64()), *((c, pa.int32()) for c in PLACE[1:]), ("digit", pa.int64()), ("whole", pa.int64())]
)


def anchor_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of windows by anchor of ``texts(text_key, text)``; texts under ``length`` bytes have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        find = Anchors(length, gram)
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_buffer().to_pybytes()
                for first, last, anchor, hashed in find.runs(text):
                    yield key, first, last, anchor, hashed, digest(text[first : last + length], anchor - first)

    long_enough = texts.where(F.octet_length("text") >= length).select("text_key", "text")
    return long_enough.mapInArrow(lambda batches: batches_of(rows(batches), RUN_ROWS), RUN_SCHEMA)


def parts_of_runs(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Runs cut into parts of at most ``size`` windows, by the distance between window and anchor.

    ``pieces`` holds runs with their text.  The bounds of the parts are counted from the
    anchor, so they fall alike in equal texts.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for run in batch.to_pylist():
                key, begin, last, anchor = (run[c] for c in PLACE)
                text, first = run["piece"], begin
                while first <= last:
                    part = (anchor - first) // size
                    end = min(last, anchor - part * size)
                    # The text that all windows of the part share, served by this run or not.
                    at = anchor - begin - part * size
                    shared = text[at : at - size + 1 + length]
                    whole = text[first - begin : end - begin + length]
                    yield key, first, end, anchor, digest(shared, part + 1), digest(whole, anchor - first)
                    first = end + 1

    return pieces.mapInArrow(lambda batches: batches_of(rows(batches), RUN_ROWS), RUN_SCHEMA)


def sort_pass(runs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """One radix pass: runs that are repeated throughout, and those that need the next digit."""
    counts = runs.groupBy("digit").agg(
        F.count(F.lit(1)).alias("runs"), F.min("whole").alias("low"), F.max("whole").alias("high")
    )
    # Read back from storage, both sides of the join are plain shuffles, and a digit that very
    # many runs share can be split over tasks.
    digits = materialize(
        counts.where("runs > 1").select("digit", (F.col("low") == F.col("high")).alias("alike")), f"{folder}/digits"
    )
    shared = materialize(runs.join(digits, "digit"), f"{folder}/shared")
    mixed = shared.where(~F.col("alike"))
    kinds = materialize(
        mixed.groupBy("digit", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*PLACE)).alias("one")),
        f"{folder}/kinds",
    )
    repeated = shared.where("alike").select(*PLACE).unionByName(
        mixed.join(kinds.where("copies > 1"), ["digit", "whole"], "left_semi").select(*PLACE)
    )
    return repeated, kinds.select("one.*")


def run_texts(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Runs with the part of their text that their windows cover, as ``piece``."""
    wanted = runs.groupBy("text_key").agg(F.collect_list(F.struct(*PLACE[1:])).alias("runs"))
    source = F.col("text").cast("binary")
    cut = F.transform(
        "runs",
        lambda r: F.struct(r.alias("run"), F.substring(source, r["first"] + 1, r["last"] - r["first"] + length).alias("piece")),
    )
    return (
        texts.join(wanted, "text_key")
        .select("text_key", F.explode(cut).alias("found"))
        .select("text_key", "found.run.*", "found.piece")
    )


def part_texts(pieces: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """Parts of runs with their text, cut out of the text of the run."""
    run = pieces.select("text_key", "anchor", F.col("first").alias("begin"), F.col("last").alias("end"), "piece")
    inside = (F.col("first") >= F.col("begin")) & (F.col("last") <= F.col("end"))
    cut = F.substring("piece", F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + length)
    return parts.join(run, ["text_key", "anchor"]).where(inside).select(*PLACE, cut.alias("piece"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, part: int = PART) -> DataFrame:
    """Byte ranges ``(text_key, start, end)`` that repeated windows cover; they may overlap."""
    folder = run_dir(texts.sparkSession, "repeated_text")
    runs = materialize(anchor_runs(texts, length, gram), f"{folder}/runs")
    repeated, unsettled = sort_pass(runs, f"{folder}/anchors")
    found = [repeated]
    pieces = materialize(run_texts(texts, unsettled, length), f"{folder}/pieces")
    parts = materialize(parts_of_runs(pieces, length, part), f"{folder}/parts")
    repeated, unsettled = sort_pass(parts, f"{folder}/parts_sorted")
    found.append(repeated)
    windows = materialize(
        parts_of_runs(part_texts(pieces, unsettled, length), length, 1), f"{folder}/windows"
    )
    found.append(sort_pass(windows, f"{folder}/windows_sorted")[0])
    return reduce(DataFrame.unionByName, found).select(
        "text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )


def cut_out(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, number of separate removed runs, and what is left of the text."""
    removed, count, at, kept = 0, 0, 0, []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not count:
            kept.append(text[at:start])
            count, at = count + 1, start
        if end > at:
            removed, at = removed + end - at, end
    return removed, count, b"".join([*kept, text[at:]])


def without_repeated_text(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Documents without repeated passages: ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    ``kept`` holds the remaining UTF-8 bytes; a cut may split a character.  All copies of a
    passage go, the first one too.  Passages are judged on the input, not on what is left,
    and never reach across documents.  A NULL text counts as empty.  Rows repeated in full
    are documents of their own, so they are repeated passages.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text")
    )
    spans = (
        repeated_spans(texts, length, gram)
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    schema = pa.schema([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2), batch.column(3).to_pylist(), strict=True)
            made = [cut_out(text.as_buffer().to_pybytes(), found or []) for text, found in rows]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), schema, strict=True)]
            if made:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *columns], names=["doc_id", "n_bytes", *schema.names]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(spans, "text_key", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "spans")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of 400 bytes or more in every document, and a digest of what is left."""
    return without_repeated_text(read_named(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
