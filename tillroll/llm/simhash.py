"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Fingerprints
within ``max_distance`` bits are found without comparing all pairs: the 64 bits
are cut into segments, and two close fingerprints must agree in some segment up
to ``max_distance // segments`` bits.  Each fingerprint therefore looks up the
small Hamming ball around each of its segments in a table keyed by segment
value, and the matches are checked on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.common import per_text
from tillroll.operators.graph import components
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text shorter than a shingle is one shingle; one without words is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, len(shingles), BLOCK):
        hashed = b"".join([digest(s, HASH_SEED) for s in shingles[start : start + BLOCK]])
        bits = np.unpackbits(np.frombuffer(hashed, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def text_hash() -> Column:
    """Tells rows that share an id apart by their texts."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document; a NULL text counts as empty."""
    narrow = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    schema = StructType([*narrow.schema.fields[:2], StructField("fingerprint", LongType())])
    return narrow.mapInArrow(
        per_text(
            lambda: lambda text: (fingerprint(text, shingle_words),), ["fingerprint"], [pa.int64()]
        ),
        schema,
    )


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values ``prints(fingerprint)`` within ``max_distance`` bits.

    Two 32-bit segments are used, so for up to three bits one segment differs in
    at most one.  Of two values one bit apart, one has that bit set; only this
    one looks the other up, by clearing it, which halves the ball.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two segments with one free bit each find distances up to 3")
    own = F.col("fingerprint")
    table = prints.select(
        own.alias("b"),
        F.posexplode(
            F.array(F.shiftrightunsigned(own, 32), own.bitwiseAND(F.lit(0xFFFFFFFF)))
        ).alias("segment", "value"),
    )
    cleared = F.transform(
        F.filter(
            F.sequence(F.lit(0), F.lit(31)),
            lambda i: F.getbit("value", i) == 1,
        ),
        lambda i: F.col("value") - F.call_function("shiftleft", F.lit(1).cast("long"), i),
    )
    probes = table.select(
        F.col("b").alias("a"),
        "segment",
        F.explode(F.concat(F.array("value"), cleared)).alias("value"),
        F.col("value").alias("from_value"),
    )
    a, b = F.col("a"), F.col("b")
    return (
        probes.join(table, ["segment", "value"])
        .where(
            (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
            & ((F.col("from_value") != F.col("value")) | (a < b))
        )
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group of every document: ``(doc_id, text_hash, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included.  Documents with equal fingerprints
    are reduced to one value before the search, so copies cost nothing there.
    An empty table gives an empty result; rows without an id get the group of
    their fingerprint, NULL if it holds no id.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    hashed = materialize(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct"
    )
    roots = components(close_pairs(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest id.

    Rows without an id stay.  Rows with the same id and text are one document and
    stay or go together; different texts under one id are judged each on its own.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")
    )
    same = (docs["doc_id"] == dropped["dropped_id"]) & (text_hash() == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return near_duplicates(read_named(spark, root, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
