"""Token sequences written to disk in training order.

Texts are tokenised, joined end to end with a separator and cut into sequences of
fixed length.  A keyed permutation of the numbers below the sequence count (a
Feistel network on the next power of four, walked until it lands below the
count) gives every sequence its slot in the training order without sorting or
storing a shuffle.  Slots are written in ranges to shard files of fixed-size
records, so slot ``s`` is record ``s % shard_sequences`` of shard
``s // shard_sequences``: a trainer reads sequentially and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

#: Split pattern of the rank files: contractions, words, numbers, symbols, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50_256
SEQUENCE_TOKENS = 1_024
SHARD_SEQUENCES = 4_096
SAMPLE_SEQUENCES = 32
WRITE_TASKS = 50_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def permuted(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Position of each ``index`` below ``count`` under the permutation chosen by ``key``.

    Every round mixes one half of the bits into the other, which can be undone,
    so the whole network is a permutation of its power-of-four domain.  Values
    that land at ``count`` or above go through it again; at most three quarters
    of the domain lie there, so walks are short.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, dtype=np.uint64)
    out = np.array(index, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(64 - half))
        out[todo] = left << shift | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def _tokenise(ranks, tokens: int):
    """Sequences of a partition, numbered in order, with the ids of the documents in each."""
    stride, end = 2 * tokens, array("H", [END_OF_TEXT]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}
        )
        part, made, buffer, inside = TaskContext.get().partitionId(), 0, b"", []

        def table(data: list, ids: list, size: int) -> pa.RecordBatch:
            rows = range(made, made + len(data))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(data), pa.int64()),
                    pa.array(rows, pa.int64()),
                    pa.array([size] * len(data), pa.int32()),
                    pa.array(ids, pa.list_(pa.int64())),
                    pa.array(data, pa.binary()),
                ],
                names=["part", "place", "tokens", "doc_ids", "data"],
            )

        for batch in batches:
            data, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if not (text := text.as_py()):
                    continue
                buffer += array("H", encoding.encode_ordinary(text)).tobytes() + end
                inside.append(doc_id)
                full = len(buffer) // stride * stride
                for at in range(0, full, stride):
                    data.append(buffer[at : at + stride])
                    ids.append(inside)
                    inside = [doc_id]
                buffer = buffer[full:]
                if not buffer:
                    inside = []
            yield table(data, ids, tokens)
            made += len(data)
        if buffer:
            padded = buffer + end * ((stride - len(buffer)) // 2)
            yield table([padded], [inside], len(buffer) // 2)

    return run


def _dictionary(samples: bytes) -> zstandard.ZstdCompressionDict | None:
    """Sample sequences as common content, without which single sequences compress poorly."""
    return zstandard.ZstdCompressionDict(samples, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if samples else None


def _place(starts: dict[int, int], total: int, key: int, samples: bytes):
    """Gives every stored sequence its slot, and compresses it for the way to its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=6, dict_data=_dictionary(samples))
        for batch in batches:
            first = np.array([starts[part] for part in batch.column(0).to_pylist()], dtype=np.int64)
            data = [compressor.compress(x.as_buffer()) for x in batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(permuted(first + batch.column(1).to_numpy(), total, key)),
                    batch.column(2),
                    batch.column(3),
                    pa.array(data, pa.binary()),
                ],
                names=["slot", "tokens", "doc_ids", "data"],
            )

    return run


def file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system of a URI or plain path, and the path in it."""
    if ":" in folder:
        return pa.fs.FileSystem.from_uri(folder)
    return pa.fs.LocalFileSystem(), folder


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write(folder: str, tokens: int, shard_sequences: int, samples: bytes):
    """Writes each shard of a partition sorted by slot, and returns where every sequence went.

    A shard gets its final name only when it is complete, so a retried or
    speculative task replaces it by the same bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(samples))
        out, name, draft = None, None, None

        def finish() -> None:
            if out is not None:
                out.close()
                files.move(draft, f"{path}/{name}")

        for batch in batches:
            slots = batch.column(0).to_numpy()
            names = [shard_name(s) for s in (slots // shard_sequences).tolist()]
            for wanted, data in zip(names, batch.column(3), strict=True):
                if wanted != name:
                    finish()
                    name, draft = wanted, f"{path}/_{wanted}-{uuid.uuid4().hex}"
                    out = files.open_output_stream(draft)
                out.write(decompressor.decompress(data.as_buffer()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names, pa.string()),
                    pa.array(slots % shard_sequences * 2 * tokens, pa.int64()),
                    batch.column(1),
                    batch.column(2),
                ],
                names=["slot", "shard", "offset", "tokens", "doc_ids"],
            )
        finish()

    return run


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    key: int = 17,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    write_tasks: int = WRITE_TASKS,
) -> DataFrame:
    """Write the documents' tokens to shards in ``folder`` and return where each sequence is.

    The index ``(slot, shard, offset, tokens, doc_ids)`` has one row per sequence:
    its place in the training order, file, byte offset, number of tokens before
    padding, and the documents it holds parts of, in order.  Sequences are packed
    within each partition of ``docs``; only the last one of a partition is padded,
    with the separator.  Empty and NULL texts give no tokens; repeated rows are
    written as often as they occur.

    The tokenised sequences are stored in ``folder`` first: their number must be
    known before slots are given out, and a lost executor then costs no second
    tokenisation.  At most ``write_tasks`` tasks write the shards, each a run of
    neighbouring ones.  ``folder`` is a URI or path that all executors reach.
    """
    spark, folder = docs.sparkSession, folder.rstrip("/")
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenise(ranks, sequence_tokens),
        "part long, place long, tokens int, doc_ids array<long>, data binary",
    ).write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6").parquet(
        f"{folder}/sequences"
    )
    sequences = spark.read.parquet(f"{folder}/sequences")
    total, starts = 0, {}
    for part, count in sorted(sequences.groupBy("part").count().collect()):
        starts[part] = total
        total += count
    samples = b"".join(r.data for r in sequences.select("data").limit(SAMPLE_SEQUENCES).collect())
    shards = max(1, -(-total // shard_sequences))
    per_task = -(-shards // write_tasks)
    written = (
        sequences.mapInArrow(
            _place(starts, total, key, samples), "slot long, tokens int, doc_ids array<long>, data binary"
        )
        .repartitionById(-(-shards // per_task), (F.col("slot") / (shard_sequences * per_task)).cast("int"))
        .sortWithinPartitions("slot")
        .mapInArrow(
            _write(folder, sequence_tokens, shard_sequences, samples),
            "slot long, shard string, offset long, tokens int, doc_ids array<long>",
        )
    )
    return materialize(written, f"{folder}/index")


def read_slots(
    folder: str, first: int, count: int, sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> Iterator[np.ndarray]:
    """Token ids of ``count`` sequences from slot ``first`` on, read shard by shard."""
    files, path = file_system(folder)
    stride = 2 * sequence_tokens
    while count > 0:
        shard, at = divmod(first, shard_sequences)
        take = min(count, shard_sequences - at)
        with files.open_input_file(f"{path}/{shard_name(shard)}") as shard_file:
            shard_file.seek(at * stride)
            for _ in range(take):
                yield np.frombuffer(shard_file.read(stride), dtype=np.uint16)
        first, count = first + take, count - take


def training_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the documents to a new folder in the session's shared root and return the index.

    The vocabulary defaults to the 50k byte-level ranks in the folder named by
    the environment variable TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return write_training_order(docs, run_dir(docs.sparkSession, "training_order"), path)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in shards in training order; returns the index of sequences."""
    return training_sequences(read_named(spark, root, "documents"))
