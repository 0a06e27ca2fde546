"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are alike when they share subsequences of three characters, which need
not be adjacent: every gap lowers the weight.  An insult with inserted or missing
characters therefore stays close to its plain form.  Word boundaries count as
characters; punctuation does not, and single letters in a row (``i d i o t``) are
read as one word.  Full-width and other styled letters count as plain ones.  Chinese and
Japanese have no spaces between words, so every two neighbouring characters are a word.

The machine works on a low-rank approximation of the kernel: words and pairs of
neighbouring words are described by their similarity to a few landmarks of both kinds.
Subsequences cross the end of a word within a pair, so that everyday words that insult
only together are told from the same words apart.  Labels belong to whole texts: every
word and pair is an example of the labels of the texts that hold it, in proportion to
their number, and clean texts weigh more, so only what clean texts hardly ever use comes
out as toxic.  A text is judged by all its words and pairs together: what exceeds the
level that clean texts seldom reach is added up and set against the length of the text.
A decision that is linear in the landmark similarities is also linear in
the subsequences themselves, so scoring a text takes one table look-up per
subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.common import fold_of, labelled_sample, per_text
from tillroll.sources.tables import read_named

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
TRAINING_TEXTS = 1_200
#: Most frequent words, and pairs of neighbouring words, that serve as examples.
TRAINING_UNITS = (40_000, 20_000)
TRAINING_CHARS = 20_000
#: Landmarks among words and among pairs: half of them toxic, half usual.
LANDMARKS = (192, 64)
GAP_WEIGHT = 0.5
CLEAN_COST = 5.0
#: Share of the words of clean texts that count as evidence, and the length from which more is needed.
SELDOM = 0.003
USUAL_LENGTH = 30
REGULARISATION = 1e-4
#: Offsets of the second and third character of a subsequence within five characters.
OFFSETS = tuple((a, b) for b in range(2, 5) for a in range(1, b))
HASH_BITS = 16
SPACE = 32
BLOCK = 1 << 20
#: Characters of scripts without spaces between words, and what ends a phrase in them.
UNSPACED = (
    "[\u3005\u3007\u3041-\u3096\u30a1-\u30fa\u30fc-\u30ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
PHRASE_END = re.compile(f"(?<={UNSPACED})[,.!?:;\u3001\u3002\u300c-\u300f]+")
INNER = re.compile(f"(?<={UNSPACED})({UNSPACED})(?={UNSPACED})")


def _kinds_of(codes: Iterable[int]) -> np.ndarray:
    """For each code point: 0 dropped, 1 letter or digit, 2 white space."""
    return np.array([2 if chr(i).isspace() else int(chr(i).isalnum()) for i in codes], dtype=np.uint8)


def _kinds() -> np.ndarray:
    """Kinds of the code points below 12288, which most texts are made of."""
    return _kinds_of(range(0x3000))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)


def letters(text: str, kinds: np.ndarray) -> np.ndarray:
    """Code points of the words in lower case, each preceded by one space, with one at the end."""
    text = normalize("NFKC", text)
    codes = _codes(text)
    if codes.max() >= len(kinds):
        codes = _codes(INNER.sub(r"\1 \1", PHRASE_END.sub(" ", text)))
    kind = kinds[np.minimum(codes, len(kinds) - 1)]
    high = codes >= len(kinds)
    if high.any():
        distinct, which = np.unique(codes[high], return_inverse=True)
        kind[high] = _kinds_of(distinct.tolist())[which]
    codes = np.where(kind == 2, SPACE, codes)[kind > 0].astype(np.uint32)
    space = codes == SPACE
    codes = codes[~(space & np.append(False, space[:-1]))]
    at = np.flatnonzero(codes == SPACE)
    single = np.diff(at) == 2
    return np.delete(codes, at[1:-1][single[:-1] & single[1:]])


def _subsequences(codes: np.ndarray):
    """Hashed subsequences from every start: ``(hash, weight, word ends crossed)`` for each pair of offsets."""
    word = np.cumsum(codes == SPACE)
    for a, b in OFFSETS:
        n = len(codes) - b
        if n <= 0:
            continue
        key = codes[:n] * np.uint32(0x9E3779B1) + codes[a : a + n] * np.uint32(0x85EBCA6B)
        key = (key ^ (key >> np.uint32(15))) + codes[b : b + n] * np.uint32(0xC2B2AE35)
        key = (key * np.uint32(0x27D4EB2F)) >> np.uint32(32 - HASH_BITS)
        yield key, np.float32(GAP_WEIGHT ** (b - 2)), word[b - 1 : b - 1 + n] - word[:n]


def similarities(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised kernel of every word, and of every two neighbours, with the columns of ``table``."""
    starts = np.flatnonzero(codes == SPACE)[:-1]
    if not len(starts):
        return np.zeros((0, *table.shape[1:])), np.zeros((0, *table.shape[1:]))
    inside, across = np.zeros((2, len(codes), *table.shape[1:]), dtype=np.float32)
    for key, weight, crossed in _subsequences(codes):
        found = table[key].T * weight
        inside[: len(key)] += (found * (crossed == 0)).T
        across[: len(key)] += (found * (crossed == 1)).T
    inside, across = (np.add.reduceat(part, starts, axis=0) for part in (inside, across))
    sizes = np.diff(np.append(starts, len(codes) - 1))

    def normalised(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        norm = sum(np.maximum(0, sizes + 1 - b) * GAP_WEIGHT ** (2 * b - 4) for _, b in OFFSETS)
        return (sums.T / np.sqrt(np.maximum(norm, 1))).T

    pairs = inside[:-1] + inside[1:] + across[:-1]
    return normalised(inside, sizes), normalised(pairs, sizes[:-1] + sizes[1:])


def landmark_table(units: list[str], kinds: np.ndarray) -> np.ndarray:
    """Normalised subsequence weights of each word or pair of words, one column for each."""
    table = np.zeros((1 << HASH_BITS, len(units)), dtype=np.float32)
    for j, unit in enumerate(units):
        for key, weight, _ in _subsequences(letters(unit, kinds)):
            np.add.at(table[:, j], key, weight)
        table[:, j] /= max(np.sqrt((table[:, j] ** 2).sum()), 1e-6)
    return table


@dataclass
class ToxicityModel:
    """Weight of every hashed subsequence, and how the evidence of a text becomes a probability."""

    weights: np.ndarray
    levels: tuple[float, float] = (0.0, 0.0)
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def margins(self, text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins of all words and of all pairs of neighbours, block by block."""
        codes = letters(text, kinds)
        cuts = np.flatnonzero(codes == SPACE)
        words, pairs = [np.zeros(0)], [np.zeros(0)]
        first, last = 0, 0
        while last < len(cuts) - 1:
            last = min(max(int(np.searchsorted(cuts, cuts[first] + BLOCK)), first + 2), len(cuts) - 1)
            single, double = similarities(codes[cuts[first] : cuts[last] + 1], self.weights)
            # Each block but the first begins with the last word of the one before.
            words.append(single[min(first, 1) :])
            pairs.append(double)
            first = last - 1
        return np.concatenate(words), np.concatenate(pairs)

    def evidence(self, margins: tuple[np.ndarray, np.ndarray]) -> list[float]:
        """What words, and pairs, exceed their usual level by, in relation to the text's length."""
        return [
            float(np.maximum(0, found - level).sum() / np.sqrt(1 + len(found) / USUAL_LENGTH)) ** 0.5
            for found, level in zip(margins, self.levels, strict=True)
        ]

    def score(self, text: str, kinds: np.ndarray) -> float:
        z = np.dot([*self.evidence(self.margins(text, kinds)), 1.0], self.calibration)
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def _svm(rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over the rows inside their margins.

    Every row is an example of both classes, at the costs ``toxic`` and ``clean``.
    """
    w = np.zeros(rows.shape[1], dtype=np.float32)
    for _ in range(25):
        decided = rows @ w
        up, down = toxic * (decided < 1), clean * (decided > -1)
        hessian = (rows * (up + down)[:, None]).T @ rows + REGULARISATION * np.eye(len(w))
        new = np.linalg.solve(hessian, rows.T @ (up - down)).astype(np.float32)
        if np.allclose(new, w, atol=1e-4):
            break
        w = new
    return w


def _units(texts: list[str], labels: list[int], kinds: np.ndarray):
    """Words, then pairs of neighbours: ``(names, toxic texts, clean texts)``, most frequent first."""
    ids: dict[str, int] = {}
    held = []
    for text in texts:
        words = "".join(map(chr, letters(text, kinds))).split()
        held.append(np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64))
    names, size = list(ids), len(ids)
    for pair, limit in enumerate(TRAINING_UNITS):
        bags = [np.unique(h[:-1] * size + h[1:] if pair else h) for h in held]
        units, which = np.unique(np.concatenate(bags), return_inverse=True)
        toxic = np.bincount(which, np.repeat(labels, [len(b) for b in bags]), len(units))
        count = np.bincount(which, minlength=len(units))
        # Among equally rare ones a fixed pseudo-random choice.
        mixed = (units.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        chosen = np.lexsort((mixed, -count))[:limit]
        yield (
            [f"{names[u // size]} {names[u % size]}" if pair else names[u] for u in units[chosen].tolist()],
            toxic[chosen],
            (count - toxic)[chosen],
        )


def _leading(names: list[str], toxic: np.ndarray, clean: np.ndarray, n: int, m: int, count: int) -> list[str]:
    """Half of ``count`` names by how far their share of toxic texts exceeds that of clean ones, half usual."""
    excess = (toxic / n - clean / m) / np.sqrt(toxic + clean + 2)
    first = np.argsort(-np.where(toxic > 0, excess, -np.inf), kind="stable")[: count // 2]
    usual = [i for i in np.argsort(-clean, kind="stable")[:count].tolist() if i not in set(first.tolist())]
    return [names[i] for i in [*first.tolist(), *usual[: count - len(first)]]]


def _calibration(found: np.ndarray, targets: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Logistic weights of the evidence, none below 0, and the constant in the last column."""
    used = np.ones(found.shape[1], dtype=bool)
    while True:
        part, fitted = found[:, used], np.zeros(used.sum())
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(part @ fitted, -40, 40)))
            hessian = (part.T * (costs * p * (1 - p))) @ part + 1e-3 * np.eye(len(fitted))
            fitted -= np.linalg.solve(hessian, part.T @ (costs * (p - targets)) + 1e-3 * fitted)
        weights = np.zeros(len(used))
        weights[used] = fitted
        if (weights[:-1] >= 0).all():
            return weights
        used[:-1] &= weights[:-1] > 0


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from whole texts labelled 1 (toxic) or 0."""
    kinds = _kinds()
    n = sum(labels)
    m = len(labels) - n
    units = list(_units(texts, labels, kinds))
    marks = [name for unit, count in zip(units, LANDMARKS, strict=True) for name in _leading(*unit, n, m, count)]
    table = landmark_table(marks, kinds)
    values, vectors = np.linalg.eigh(table.T @ table)
    keep = values > 1e-3
    whiten = vectors[:, keep] / np.sqrt(values[keep])

    rows = np.ones((sum(len(names) for names, _, _ in units), whiten.shape[1] + 1), dtype=np.float32)
    at = 0
    for kind, (names, _, _) in enumerate(units):
        for i in range(0, len(names), 1000):
            part = names[i : i + 1000]
            codes = np.array([*map(ord, f" {' '.join(part)} ")], dtype=np.uint32)
            rows[at : at + len(part), :-1] = similarities(codes, table)[kind][:: kind + 1] @ whiten
            at += len(part)
    toxic, clean = (np.concatenate([u[i] for u in units]).astype(np.float32) for i in (1, 2))
    w = _svm(rows, toxic / n, clean / m * CLEAN_COST)
    model = ToxicityModel((table @ (whiten @ w[:-1])).astype(np.float32))

    targets = np.array(labels, dtype=float)
    margins = [model.margins(text, kinds) for text in texts]
    usual = [np.concatenate([f[i] for f, y in zip(margins, labels, strict=True) if not y]) for i in (0, 1)]
    model.levels = tuple(float(np.quantile(u, 1 - SELDOM)) if len(u) else 0.0 for u in usual)
    found = np.array([[*model.evidence(pair), 1.0] for pair in margins])
    costs = np.where(targets == 1, 1.0, CLEAN_COST)
    model.calibration = tuple(_calibration(found, targets, costs).tolist())
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for the whole text of every document.

    The model is fitted on at most ``TRAINING_TEXTS`` labelled texts of each class
    outside the held-out fold, none longer than ``TRAINING_CHARS``, and their
    ``TRAINING_UNITS`` most frequent words and pairs of words.  NULL texts are empty.  Without labels of both classes every score is 0.
    """
    sample = labelled_sample(
        docs.where(F.length("text") <= TRAINING_CHARS), labels, "toxic", FOLDS, HELD_OUT, TRAINING_TEXTS
    ).orderBy("doc_id", "text").collect()
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    if len({r.label for r in sample}) < 2:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        model = docs.sparkSession.sparkContext.broadcast(
            fit([r.text for r in sample], [r.label for r in sample])
        )

        def prepare():
            kinds = _kinds()
            return lambda text: (model.value.score(text, kinds),)

        scored = docs.select("doc_id", "text").mapInArrow(
            per_text(prepare, ["score"], [pa.float64()]), schema
        )
    return scored.select(
        "doc_id",
        F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fold."""
    return toxicity_scores(read_named(spark, root, "documents"), read_named(spark, root, "labels"))
