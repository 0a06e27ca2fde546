"""Language of web pages and documents by Bayesian fusion of four kinds of evidence.

The text's likelihood under each language comes from hashed byte trigrams.  It is
combined with the language that the markup declares and with a prior for the
address.  Priors are themselves estimated from the data: the expected number of
texts per language is summed by host, registered domain, address suffix and over
everything, and each level is smoothed towards the next, so a host with few pages
mostly follows its domain.  A text's own share is taken out of its host's prior.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample, per_text
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

TEXTS_PER_LANGUAGE = 500
TRAINING_CHARS = 20_000
HASH_BITS = 16
#: Trigrams overlap and repeat, so a text counts as at most this many independent ones.
INDEPENDENT_TRIGRAMS = 60
DECLARED_TRUST = 0.9
SMOOTHING = 5.0
SUFFIX_WEIGHT = 50.0
#: Main language of country suffixes.
SUFFIX_LANGUAGES = {
    "at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "mx": "es", "uk": "en", "us": "en",
}
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
DECLARED = r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"
HOST = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)"


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.uint32)
    key = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities (one column each).

    Fitted on at most ``per_language`` documents of each language in ``lang``,
    leaving out those longer than ``TRAINING_CHARS``.  Without any there are no languages.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & (F.length("text") <= TRAINING_CHARS))
    named = [r.lang for r in docs.where("lang IS NOT NULL").select("lang").distinct().collect()]
    if not named:
        return [], np.zeros((1 << HASH_BITS, 0), dtype=np.float32)
    chosen = reduce(
        DataFrame.unionByName,
        [
            bounded_sample(docs.where(F.col("lang") == name).select("doc_id"), "doc_id", per_language)
            .withColumn("language", F.lit(name))
            for name in named
        ],
    )
    rows = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    languages = sorted({r.language for r in rows})
    counts = np.full((1 << HASH_BITS, len(languages)), 0.1)
    for row in rows:
        np.add.at(counts[:, languages.index(row.language)], trigrams(row.text or ""), 1)
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _sum(parts: list[Column]) -> Column:
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def identify(records: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Most likely language of every record: its columns other than ``text``, plus the result.

    ``records`` has ``text``, ``declared`` (language named by the markup or NULL)
    and ``host`` (NULL if unknown) besides its own columns.  Added are ``language``,
    its ``probability`` and ``text_language``, the one that the text alone suggests.
    A record without any evidence follows the prior of all records.  When no languages are
    known, the added columns are NULL.
    """
    count = len(languages)
    if not count:
        return records.drop("text").selectExpr(
            "*", "CAST(NULL AS string) language", "CAST(NULL AS double) probability", "CAST(NULL AS string) text_language"
        )
    shared = records.sparkSession.sparkContext.broadcast(model)

    def prepare():
        table = shared.value

        def likelihood(text: str) -> tuple[list[float]]:
            found = trigrams(text)
            if not len(found):
                return ([0.0] * count,)
            seen = np.bincount(found, minlength=len(table)) @ table if len(found) > len(table) else table[found].sum(axis=0)
            fit = seen / len(found) * min(len(found), INDEPENDENT_TRIGRAMS)
            return ((fit - fit.max()).tolist(),)

        return likelihood

    kept = [f for f in records.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fit array<double>"])
    fitted = records.mapInArrow(per_text(prepare, ["fit"], [pa.list_(pa.float64())]), schema)
    declared = F.col("declared").isin(languages)
    other = (1 - DECLARED_TRUST) / max(1, count - 1)
    evidence = [
        F.exp(F.col("fit")[i])
        * F.when(declared, F.when(F.col("declared") == name, DECLARED_TRUST).otherwise(other)).otherwise(1.0)
        for i, name in enumerate(languages)
    ]
    e, p = [f"e{i}" for i in range(count)], [f"p{i}" for i in range(count)]
    scored = fitted.withColumns(dict(zip(e, evidence, strict=True)))
    scored = scored.withColumns({p[i]: F.col(e[i]) / _sum([F.col(x) for x in e]) for i in range(count)})
    scored = materialize(scored, f"{run_dir(records.sparkSession, 'language')}/evidence")

    hosts = (
        scored.groupBy("host")
        .agg(*(F.sum(x).alias(x) for x in p))
        .withColumn("domain", F.coalesce(F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.lit("")))
        .withColumn("suffix", F.coalesce(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit("")))
    )

    def level(keys: list[str], name: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(*(F.sum(x).alias(f"{name}_{x}") for x in p))

    joined = (
        hosts.join(level(["domain", "suffix"], "domain"), ["domain", "suffix"])
        .join(level(["suffix"], "suffix"), "suffix")
        .crossJoin(F.broadcast(level([], "all")))
    )
    known = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    prior = [(F.col(f"all_{x}") + 1) / (_sum([F.col(f"all_{y}") for y in p]) + count) for x in p]
    country = known[F.col("suffix")]
    extra = [F.when(country == name, SUFFIX_WEIGHT).otherwise(0.0) for name in languages]
    for name in ("suffix", "domain"):
        counted = [F.col(f"{name}_{x}") + (extra[i] if name == "suffix" else 0) for i, x in enumerate(p)]
        prior = [(c + SMOOTHING * q) / (_sum(counted) + SMOOTHING) for c, q in zip(counted, prior, strict=True)]
    priors = joined.select(
        F.col("host").alias("prior_host"),
        *(q.alias(f"q{i}") for i, q in enumerate(prior)),
        *(F.col(x).alias(f"host_{x}") for x in p),
    )
    combined = scored.join(priors, F.col("host").eqNullSafe(F.col("prior_host")))
    weights = [
        F.col(e[i]) * (F.greatest(F.col(f"host_{p[i]}") - F.col(p[i]), F.lit(0.0)) + SMOOTHING * F.col(f"q{i}"))
        for i in range(count)
    ]
    options = F.array(*(F.struct(w.alias("weight"), F.lit(n).alias("name")) for w, n in zip(weights, languages, strict=True)))
    by_text = F.array(*(F.struct(F.col("fit")[i].alias("fit"), F.lit(n).alias("name")) for i, n in enumerate(languages)))
    best = F.array_max("options")
    return combined.withColumn("options", options).select(
        *(f.name for f in kept),
        best["name"].alias("language"),
        (best["weight"] / F.aggregate("options", F.lit(0.0), lambda t, o: t + o["weight"])).alias("probability"),
        F.array_max(by_text)["name"].alias("text_language"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Text, declared language and host of web pages ``(page_id, url, html)``."""
    declared = F.lower(F.regexp_extract("html", DECLARED, 1))
    host = F.lower(F.regexp_extract("url", HOST, 1))
    return pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        F.regexp_replace("html", MARKUP, " ").alias("text"),
        F.when(declared != "", declared).alias("declared"),
        F.when(host != "", host).alias("host"),
    )


def document_records(docs: DataFrame) -> DataFrame:
    """Documents have no markup; their source takes the place of the host."""
    return docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text",
        F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"),
    )


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page and every document."""
    docs = read_named(spark, root, "documents")
    languages, model = train(docs)
    records = page_records(read_named(spark, root, "pages")).unionByName(document_records(docs))
    return identify(records, languages, model)
