"""The slot permutation, and an exact round trip from documents to shards and back."""

import os

import numpy as np
import pytest
import tiktoken

from tillroll.llm.training_order import (
    END_OF_TEXT,
    PATTERN,
    VOCABULARY,
    permuted,
    read_ranks,
    read_slots,
    write_training_order,
)


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 65, 1000])
def test_slots_are_a_permutation(count):
    slots = permuted(np.arange(count), count, 9)
    assert sorted(slots.tolist()) == list(range(count))
    if count == 1000:
        assert slots.tolist() != permuted(np.arange(count), count, 10).tolist()
        assert abs(np.corrcoef(slots, np.arange(count))[0, 1]) < 0.1


def test_shards_hold_every_text(make_docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = {i: f"Text number {i}, " + "with words " * (i % 40) for i in range(300)}
    texts |= {300: "", 301: None, 302: "ünïcode <|endoftext|>\n\n  spaces"}
    folder = f"{scratch_dir}/shards"
    index = write_training_order(
        make_docs(*texts.items()), folder, path, sequence_tokens=32, shard_sequences=50, write_tasks=2
    ).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    sequences = list(read_slots(folder, 0, len(index), 32, 50))
    for slot in (0, 49, 50, len(index) - 1):
        assert (next(read_slots(folder, slot, 1, 32, 50)) == sequences[slot]).all()
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    expected = {i: encoding.encode_ordinary(t) for i, t in texts.items() if t}
    assert sum(r.tokens for r in index) == sum(len(t) + 1 for t in expected.values())
    held = {i: 0 for i in expected}
    for row, tokens in zip(index, sequences, strict=True):
        assert len(tokens) == 32 and (tokens[row.tokens :] == END_OF_TEXT).all()
        for i in row.doc_ids:
            held[i] += 1
        if len(row.doc_ids) > 2:
            middle = expected[row.doc_ids[1]]
            flat = tokens.tolist()
            assert any(flat[k : k + len(middle)] == middle for k in range(len(flat)))
    assert all(held.values())


def test_no_documents(make_docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    assert write_training_order(make_docs((1, None)), f"{scratch_dir}/none", path).count() == 0
