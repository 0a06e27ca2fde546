"""One name per product, so that misspelt or missing descriptions stop splitting its totals.

Descriptions of one product are alike when they differ by at most an eighth of their
characters, whatever their case and spacing.  One differing character spoils at most four
pieces of four characters, so alike texts share most of their pieces, and only such pairs are
compared in full.  Descriptions linked directly or through others form a group, which takes
the name used on most lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import UNKNOWN_PRODUCT
from tillroll.operators.graph import components
from tillroll.plans.cleaning import product_lines
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

#: Characters of the longer text for each one that may differ.
CHARACTERS_PER_EDIT = 8
SHARED_CHARACTERS = 4


def similar_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of the same product that share enough pieces to be alike, every alike pair among them."""
    # Cut from one end to the other, once per offset: a substring would count characters from the start each time.
    every = F.lit(f"(?s).{{{SHARED_CHARACTERS}}}")
    offsets = [F.expr(f"substring(text, {start})") for start in range(1, SHARED_CHARACTERS + 1)]
    pieces = F.array_distinct(F.concat(*(F.regexp_extract_all(rest, every, F.lit(0)) for rest in offsets)))
    # A text one edit away from one of eight characters has at least seven.  Pieces travel
    # without the text they come from, which may be thousands of characters long.
    cut = (
        texts.where(F.length("text") >= CHARACTERS_PER_EDIT - 1)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "node")
        .select("stock_code", "node", F.length("text").alias("size"), pieces.alias("pieces"))
    )
    # No text here is without pieces.  A plain explode would look for such texts before they are dealt out.
    found = cut.select("stock_code", F.explode_outer("pieces").alias("piece"), "node", "size", F.size("pieces").alias("n"))
    other = found.select(
        "stock_code", "piece", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("n").alias("b_n")
    )
    longer, difference = F.greatest("size", "b_size"), F.abs(F.col("size") - F.col("b_size"))
    spoilt = F.floor(longer / CHARACTERS_PER_EDIT) * SHARED_CHARACTERS
    return (
        found.join(other, ["stock_code", "piece"])
        .where((F.col("node") < F.col("b")) & (difference * CHARACTERS_PER_EDIT <= longer))
        .groupBy(F.col("node").alias("a"), "b")
        .agg(F.count(F.lit(1)).alias("shared"), F.first(F.greatest("n", "b_n") - spoilt).alias("needed"))
        .where("shared >= needed")
        .select("a", "b")
    )


def alike_pairs(texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between alike ``texts(stock_code, text, node)`` of the same product."""
    pairs = similar_pairs(texts)
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")), side)
    edits = F.levenshtein("a_text", "b_text") * CHARACTERS_PER_EDIT
    return pairs.where(edits <= F.greatest(F.length("a_text"), F.length("b_text"))).select("a", "b")


def name_products(products: DataFrame) -> DataFrame:
    """``(stock_code, description, name, lines)`` for every description in the product view.

    Ties go to the smallest name.  A missing description takes the name of the product's
    largest group, and stays as it is when the product has no other.
    """
    folder = run_dir(products.sparkSession, "product_names")
    text = F.upper(F.regexp_replace("description", " +", " "))
    counted = materialize(
        products.where("is_product_code")
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("*", text.alias("text"), F.xxhash64("stock_code", text).alias("node")),
        f"{folder}/descriptions",
    )
    known = counted.where(F.col("description") != UNKNOWN_PRODUCT)
    roots = components(alike_pairs(known.select("stock_code", "text", "node").distinct()))
    grouped = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = grouped.groupBy("stock_code", "root").agg(
        F.min(F.struct((-F.col("lines")).alias("order"), "description"))["description"].alias("name"),
        F.sum("lines").alias("group_lines"),
    )
    largest = groups.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("group_lines")).alias("order"), "name"))["name"].alias("name")
    )
    named = grouped.join(groups, ["stock_code", "root"]).select("stock_code", "description", "name", "lines")
    missing = counted.where(F.col("description") == UNKNOWN_PRODUCT).join(largest, "stock_code", "left")
    return named.unionByName(
        missing.select("stock_code", "description", F.coalesce("name", "description").alias("name"), "lines")
    )


def product_names(spark: SparkSession, root: str) -> DataFrame:
    """The name of every product description in the invoice lines."""
    return name_products(product_lines(read_named(spark, root, "retail_lines")))
