"""Groups the spelling variants of a vocabulary: words one edit apart, rare ones under common ones.

The words of all documents are counted.  Two words are near when they differ by exactly
one inserted, deleted or replaced character.  Near words are found in an index of the
vocabulary that is searched from both ends:

* A word is cut into halves.  One edit leaves one half untouched, so that half is matched
  exactly, and the search extends over the other half, allowing one edit.
* The index is an FM-index: the words, each between delimiters, with the characters before
  every suffix in suffix order.  A matched part is an interval of suffix ranks, and a
  further character narrows the interval by two rank look-ups.  One index reads the words
  forwards and one backwards, so either half can be the exact one.

The vocabulary is spread over shards by the first letters of a word for one direction and
by its last letters for the other, which near words share.  A shard with more words than
one index should hold is indexed in blocks, and its words are looked up in each of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize, run_dir

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent a near word must be to count as the usual form.
DOMINANCE = 10
BLOCK_WORDS = 20_000
WORDS_AT_ONCE = 2_000
#: Distinct words a task counts before it hands on its sums.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters with A-Z in lower case, and how often they occur overall.

    Only words of ``min_length`` characters or more that occur ``min_count`` times are kept.
    """
    # Every letter is one byte of Latin-1, whose lower() changes A-Z only.
    find = re.compile(f"[{LETTERS}]{{{min_length},}}".encode("latin-1")).findall
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def batch_of(counts: dict[bytes, int]) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], schema=schema
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for word in find((text.as_py() or "").encode("latin-1", "replace").lower()):
                    counts[word] += 1
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return (
        docs.select("text")
        .mapInArrow(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


class SuffixIndex:
    """FM-index of distinct words, searched from their last character towards the first.

    Characters are numbered from 2; 0 is the delimiter before and after every word, and 1
    stands before the first one.  Suffixes are ordered up to their delimiter and then by
    word, so with sorted words the delimiter rows are the words themselves, in order.
    """

    def __init__(self, words: np.ndarray, alphabet: np.ndarray) -> None:
        codes, lengths = encode(words, alphabet)
        size = len(codes) + len(words) + 1
        text = np.zeros(size, dtype=np.int64)
        ends = np.cumsum(lengths + 1)
        inside = np.ones(size, dtype=bool)
        inside[0] = inside[ends] = False
        text[inside] = codes
        order = self._suffix_order(text, inside, int(lengths.max(initial=0)))
        before = np.where(order > 0, text[order - 1], 1)
        self.size = size
        self.ranks = np.sort(before * (size + 1) + np.arange(size))

    @staticmethod
    def _suffix_order(text: np.ndarray, inside: np.ndarray, longest: int) -> np.ndarray:
        """Suffixes in order, compared up to the delimiter, by doubling the part compared."""
        size, step = len(text), 1
        at = np.arange(size)
        left = np.minimum.accumulate(np.where(inside, size, at)[::-1])[::-1] - at
        rank = text.copy()
        while step <= longest:
            further = np.where(left > step, rank[np.minimum(at + step, size - 1)] + 1, 0)
            _, rank = np.unique(rank * (size + 2) + further, return_inverse=True)
            step *= 2
        return np.argsort(rank, kind="stable")

    def extend(self, low: np.ndarray, high: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that start with ``char`` followed by the matched part."""
        base = char * (self.size + 1)
        return np.searchsorted(self.ranks, base + low), np.searchsorted(self.ranks, base + high)


def encode(words: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character numbers of all words in a row, and the length of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return np.searchsorted(alphabet, points) + 2, lengths


class Lookup:
    """Words to look up in an index, with one edit before their last ``exact`` characters."""

    def __init__(self, words: np.ndarray, exact: np.ndarray, index_words: np.ndarray) -> None:
        joined = "".join([*index_words, *words]).encode("utf-32-le")
        self.alphabet = np.unique(np.frombuffer(joined, dtype=np.uint32))
        self.index = SuffixIndex(index_words, self.alphabet)
        self.codes, self.lengths = encode(words, self.alphabet)
        self.ends, self.exact = np.cumsum(self.lengths) - 1, exact
        own = set(index_words)
        self.known = np.fromiter((w in own for w in words), np.int64, len(words))
        self.all_rows = len(index_words) + 1

    def next_char(self, query: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """The character before the last ``depth`` ones."""
        return self.codes[self.ends[query] - depth]

    def pairs(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Arrays of two rows: words and the index words one edit away."""
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.all_rows)
        edited = [np.zeros((4, 0), np.int64)]
        for depth in range(int(self.lengths[query].max()) + 1):
            # Only words that share the matched part with another word can have a near one.
            going = (high - low > self.known[query]) & (depth <= self.lengths[query])
            query, low, high = query[going], low[going], high[going]
            free = depth >= self.exact[query]
            if free.any():
                edited.append(self._edited(query[free], low[free], high[free], depth))
            more = depth < self.lengths[query]
            query, low, high = query[more], low[more], high[more]
            if not len(query):
                break
            low, high = self.index.extend(low, high, self.next_char(query, depth))
        return self._finish(*np.concatenate(edited, axis=1))

    def _edited(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        """States (word, depth, interval) after a character is left out, added or replaced."""
        letters = depth < self.lengths[query]
        expected = np.where(letters, self.next_char(query, np.where(letters, depth, 0)), 0)
        made = [(query[letters], np.full(letters.sum(), depth + 1), low[letters], high[letters])]
        # Words with the same ending share an interval, which is extended once for all of them.
        _, one, which = np.unique(low * (self.all_rows + self.index.size) + high, return_index=True, return_inverse=True)
        for char in range(2, len(self.alphabet) + 2):
            first, last = self.index.extend(low[one], high[one], np.full(len(one), char))
            found = np.flatnonzero((last > first)[which])
            at, first, last = query[found], first[which[found]], last[which[found]]
            made.append((at, np.full(len(at), depth), first, last))
            changed = letters[found] & (expected[found] != char)
            made.append((at[changed], np.full(changed.sum(), depth + 1), first[changed], last[changed]))
        return np.concatenate([np.stack(m) for m in made], axis=1)

    def _finish(self, query: np.ndarray, depth: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
        """Match what is left of the words exactly, up to the delimiter before them."""
        while len(query):
            done = depth == self.lengths[query]
            # The delimiter before a word leads to the word's own row.
            row, end = self.index.extend(low[done], high[done], np.zeros(done.sum(), np.int64))
            yield np.stack([query[done], row])[:, end > row]
            query, depth, low, high = query[~done], depth[~done], low[~done], high[~done]
            low, high = self.index.extend(low, high, self.next_char(query, depth))
            found = high > low
            query, depth, low, high = query[found], depth[found] + 1, low[found], high[found]


def one_edit_pairs(index_words: np.ndarray, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)``: ``words[i]`` and ``index_words[j]`` differ by one edit.

    The last ``exact[i]`` characters are matched exactly, the others with one edit.
    ``index_words`` are sorted and distinct.
    """
    found = [np.zeros(0, np.int64)]
    if len(index_words) and len(words):
        lookup = Lookup(words, exact, index_words)
        # Words with the same ending are looked up together; a part at a time bounds the memory.
        order = np.argsort(np.array([w[::-1] for w in words], dtype=object), kind="stable")
        for start in range(0, len(words), WORDS_AT_ONCE):
            for i, j in lookup.pairs(order[start : start + WORDS_AT_ONCE]):
                found.append(i * len(index_words) + j)
    return np.divmod(np.unique(np.concatenate(found)), max(1, len(index_words)))


def _near_in_block(table: pa.Table) -> pa.Table:
    """Near words of the block's queries: how many there are, and the most frequent one."""
    backwards = table.column("backwards")[0].as_py()
    word = np.array(table.column("word").to_pylist(), dtype=object)
    count = table.column("n").to_numpy()
    asked, indexed = (table.column(c).to_numpy() for c in ("asked", "indexed"))
    halves = np.fromiter((len(w) // 2 for w in word), np.int64, len(word))
    lengths = np.fromiter(map(len, word), np.int64, len(word))
    # Read backwards, the first half of a word is its end.
    spelt = np.array([w[::-1] for w in word], dtype=object) if backwards else word
    rows = np.flatnonzero(indexed)
    rows = rows[np.argsort(spelt[rows], kind="stable")]
    queries = np.flatnonzero(asked)
    exact = halves if backwards else lengths - halves
    i, j = one_edit_pairs(spelt[rows], spelt[queries], exact[queries])
    i, j = queries[i], rows[j]
    if not backwards:
        # Words that also share the first half are found by the other direction.
        apart = [not word[b].startswith(word[a][: halves[a]]) for a, b in zip(i, j, strict=True)]
        i, j = i[np.array(apart, dtype=bool)], j[np.array(apart, dtype=bool)]
    place = np.empty(len(word), np.int64)
    place[np.argsort(word, kind="stable")] = np.arange(len(word))
    best = np.lexsort((place[j], -count[j], i))
    i, j = i[best], j[best]
    ends = np.flatnonzero(np.diff(i, append=-1))
    first = np.append(0, ends[:-1] + 1)[: len(ends)]
    return pa.table(
        {
            "word": pa.array(word[i[first]], pa.string()),
            "n_near": pa.array(ends - first + 1, pa.int64()),
            "near": pa.array(word[j[first]], pa.string()),
            "near_n": pa.array(count[j[first]], pa.int64()),
        }
    )


def _meeting(words_of: Column, index_of: Column, asked: bool, indexed: bool) -> Column:
    return F.struct(
        words_of.alias("words_of"),
        index_of.alias("index_of"),
        F.lit(asked).alias("asked"),
        F.lit(indexed).alias("indexed"),
    )


def near_words(counts: DataFrame, block_words: int = BLOCK_WORDS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n_near, near, near_n)`` of the words that have near words in ``counts(word, n)``.

    ``near`` is the most frequent near word, the smallest one on ties.  Words must be
    distinct and have at least ``min_length`` characters, which bounds the letters that
    near words share at either end.
    """
    shards = max(1, -(-counts.count() // block_words))
    head, tail = min_length // 2, min_length - min_length // 2
    ends = F.explode(
        F.array(
            F.struct(F.lit(True).alias("backwards"), F.substring("word", 1, head).alias("shared")),
            F.struct(F.lit(False).alias("backwards"), F.substring("word", -tail, tail).alias("shared")),
        )
    )
    placed = counts.select("word", "n", ends.alias("end")).select(
        "word", "n", "end.backwards", F.pmod(F.xxhash64("end.shared"), F.lit(shards)).alias("shard")
    )
    # One row for each direction and shard, so about two for every index built.
    sizes = placed.groupBy("backwards", "shard").agg(F.ceil(F.count("word") / (2 * block_words)).alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    # Every block of words meets every block's index in a group of its own.
    meeting = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda k: F.when(k == own, F.array(_meeting(own, own, True, True))).otherwise(
            F.array(_meeting(own, k, True, False), _meeting(k, own, False, True))
        ),
    )
    found = (
        placed.join(F.broadcast(sizes), ["backwards", "shard"])
        .select("*", F.explode(F.flatten(meeting)).alias("at"))
        .select("word", "n", "backwards", "shard", "at.*")
        .groupBy("backwards", "shard", "words_of", "index_of")
        .applyInArrow(_near_in_block, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))
    )


def spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Words of all documents with their usual form: ``(word, form, root, n, n_near, form_n)``.

    A word's ``form`` is its most frequent near word if that occurs ``dominance`` times as
    often as the word; ``root`` follows the forms to the last one.  Both ways of writing
    stay in the vocabulary.  NULL and empty texts hold no words; repeated rows count.
    """
    folder = run_dir(docs.sparkSession, "spelling")
    counts = materialize(word_counts(docs, min_length, min_count), f"{folder}/words")
    usual = F.col("near_n") >= dominance * F.col("n")
    words = materialize(
        counts.join(near_words(counts, block_words, min_length), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near")).alias("form"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        f"{folder}/near",
    )
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ``dominance`` times as frequent, so a chain has fewer links than a count has
    # digits in that base.  Every round doubles the links followed.
    steps = 1
    while dominance**steps < 2**63:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
            f"{folder}/roots{steps}",
        )
        steps *= 2
    return words.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
