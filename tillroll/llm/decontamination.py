"""Finding benchmark items inside documents, small edits included.

An item is cut into one more piece than the number of edits allowed.  However
the edits fall, at least one piece then stays intact, so every leaked item shows
an exact piece hit.  All pieces are searched at once with an Aho-Corasick
automaton, and the text around each hit is verified with Myers' bit-parallel
edit distance against the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tillroll.sources.tables import read_named

EDIT_SHARE = 0.08
SHORT_ITEM = 24
PROSE_WORDS = 4
BLOCK_CHARS = 8_000_000


def normalised(text: str) -> str:
    """Lower case with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into ``edits + 1`` consecutive pieces of near-equal length, with their offsets."""
    cuts = [i * len(item) // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the bits of the positions where the item has it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance of the item to any part of ``text``, and where that part ends."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = full, 0, length
    best, end = length, 0
    for i, c in enumerate(text):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise = rise << 1 & full
        up = (fall << 1 & full) | (full & ~(diagonal | rise))
        down = rise & diagonal
        if distance < best:
            best, end = distance, i + 1
    return best, end


class ItemSearch:
    """Searches documents for a block of items ``(item_id, text)``."""

    def __init__(self, items: list[tuple], edit_share: float) -> None:
        self.items = []
        short: dict[str, list] = {}
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalised(text or "")
            if len(text) < SHORT_ITEM:
                if text:
                    short.setdefault(text, []).append(item_id)
                continue
            edits = int(len(text) * edit_share)
            for offset, piece in pieces(text, edits):
                found.setdefault(piece, []).append((len(self.items), offset))
            self.items.append((item_id, len(text), edits, letter_masks(text)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()
        self.empty = not found
        self.short = ahocorasick.Automaton()
        for item, ids in short.items():
            self.short.add_word(item, (item, ids))
        if short:
            self.short.make_automaton()

    def short_items(self, text: str) -> dict[object, bool]:
        """Short items that stand in the text as whole words, and whether each may be ordinary prose."""
        found = {}
        for end, (item, ids) in self.short.iter(text) if len(self.short) else ():
            start = end + 1 - len(item)
            if not (text[max(start - 1, 0) : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                prose = item != text and len(item.split()) < PROSE_WORDS
                found.update(dict.fromkeys(ids, prose))
        return found

    def leaks(self, text: str) -> list[tuple[object, int, bool]]:
        """``(item_id, distance, may_be_prose)`` of every item found in the text."""
        text = normalised(text)
        leaks = [(item_id, 0, prose) for item_id, prose in self.short_items(text).items()]
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, places) in [] if self.empty else self.automaton.iter(text):
            for k, offset in places:
                start = end + 1 - size - offset
                if best.get(k) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                _, length, edits, masks = self.items[k]
                around = text[max(0, start - edits) : start + length + edits]
                distance, _ = best_match(masks, length, around)
                if distance <= min(edits, best.get(k, edits)):
                    best[k] = distance
        return leaks + [(self.items[k][0], distance, False) for k, distance in best.items()]


def _search(items: list[Row], edit_share: float, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch([(r.item_id, r.text) for r in items], edit_share)
        for batch in batches:
            rows, ids, distances, prose = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                for item_id, distance, may_be_prose in search.leaks(text.as_py() or ""):
                    rows.append(i)
                    ids.append(item_id)
                    distances.append(distance)
                    prose.append(may_be_prose)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(ids, id_type),
                    pa.array(distances, pa.int32()),
                    pa.array(prose, pa.bool_()),
                ],
                names=["doc_id", "item_id", "distance", "may_be_prose"],
            )

    return run


def _without(items: list[Row], edit_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch([(r.item_id, r.text) for r in items], edit_share)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            clean = [all(prose for *_, prose in search.leaks(text.as_py() or "")) for text in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return run


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The items that have a text, in blocks of bounded size; one empty block if there are none."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()


def leaked_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark items found in documents: ``(doc_id, item_id, distance, may_be_prose)``, one row per pair.

    An item counts as found when some part of the document is within
    ``edit_share`` of the item's length in single-character edits, letter case
    and white-space runs aside.  Items under 24 characters are found unedited, as
    whole words; those of fewer than four words inside a longer text are marked
    ``may_be_prose``.  Empty items are never found.
    The benchmark is searched in blocks of bounded size, each in one pass over
    the documents, which are never shuffled.  NULL texts are empty.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            benchmark.schema["item_id"],
            StructField("distance", IntegerType()),
            StructField("may_be_prose", BooleanType()),
        ]
    )
    id_type = pa.string() if benchmark.schema["item_id"].dataType.typeName() == "string" else pa.int64()
    found = None
    for rows in _item_blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(_search(rows, edit_share, id_type), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, those that may be ordinary prose aside.

    Every row is judged by its own text, so missing or repeated ids do not matter.
    """
    for rows in _item_blocks(benchmark):
        docs = docs.mapInArrow(_without(rows, edit_share), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return leaked_items(read_named(spark, root, "documents"), read_named(spark, root, "benchmark"))
