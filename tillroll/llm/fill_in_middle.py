"""Fill-in-the-middle training texts: a document cut at line ends, its middle moved to the end.

A language model learns to complete text between two given parts when the middle
follows them in training.  Each document is cut into lines, two cut points are drawn
from a hash of its id, and one regular expression per row captures the three parts in
a single match: the counted groups are possessive, so the match walks the lines once
and never backtracks.  Everything is a projection over the documents; nothing is
shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_named

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE)))


def _draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the SHA-256 of ``<seed>:<key>``; a NULL key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 7, changed_percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """Every document with its fill-in-the-middle text: ``(doc_id, text, n, form, output)``.

    ``n`` counts the lines.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``, which leaves the text as it is.  Plain are the share of
    documents beyond ``changed_percent``, empty texts, and texts that hold a mark
    themselves, as those could not be taken apart again.  A NULL text counts as empty.
    The same id always gives the same cuts, so repeated rows give equal results.
    """
    cut_a, cut_b, plain_draw, order_draw = _draws("doc_id", seed)
    lines = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n")
    )
    a, b = cut_a % (F.col("n") + 1), cut_b % (F.col("n") + 1)
    prefix_lines, middle_lines = F.least(a, b), F.greatest(a, b) - F.least(a, b)
    pattern = F.concat(
        F.lit(rf"\A((?:{LINE}){{"),
        prefix_lines.cast("string"),
        F.lit(rf"}}+)((?:{LINE}){{"),
        middle_lines.cast("string"),
        F.lit(r"}+)([\s\S]*)\z"),
    )
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (plain_draw % 100 >= changed_percent)
    form = F.when(plain, "plain").when(order_draw % 100 < suffix_first_percent, "spm").otherwise("psm")
    layout = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"
    )
    return lines.withColumn("form", form).withColumn(
        "output",
        F.when(F.col("form") == "plain", F.col("text")).otherwise(
            F.regexp_replace("text", pattern, layout)
        ),
    )


def parts_of(output: str = "output", form: str = "form") -> Column:
    """Prefix, middle and suffix of a text made by ``fill_in_middle``; NULL for plain texts."""
    pieces = F.split(output, ANY_MARK)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))

    def named(prefix: Column, suffix: Column) -> Column:
        return F.struct(prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"))

    return F.when(F.col(form) == "psm", named(first, second)).when(F.col(form) == "spm", named(second, first))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from the transformed one and its form."""
    parts = parts_of(output, form)
    return F.coalesce(F.concat(parts["prefix"], parts["middle"], parts["suffix"]), F.col(output))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the result and of the rebuilt text."""
    made = fill_in_middle(read_named(spark, root, "documents")).withColumn("parts", parts_of())
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
