import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from answerlens.llm import packing, training_order
from answerlens.llm.tokens import tokenizer_file, word_encoder

ODD = [None, "", " ", "It's 3.14, don't!", "Ünïcode ÇA İstanbul Σας, é", "a<|endoftext|>b", "x \x1c y\t z w", "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def texts():
    r = random.Random(5)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(1, 9))) for _ in range(300)]
    return ODD + [" ".join(r.choices(words, k=r.choice([3, 80, 700, 2500]))) for _ in range(120)]


load = lru_cache(Tokenizer.from_file)


def ids_of(tokenizer, text):
    return load(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(tokenizer):
    encoder = word_encoder(tokenizer)
    for text in texts()[:30]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids_of(tokenizer, text)


def test_every_id_lies_in_one_piece(documents, tokenizer):
    rows = list(enumerate(texts()))
    got = packing.pack_documents(documents(rows).repartition(5), tokenizer).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for doc, text in rows:
        pieces = sorted(by_doc[doc], key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(tokenizer, text) + [2]
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids) // 4}
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(by_sequence) <= sum(r.length for r in got) / 4096 * 1.02 + 1


def test_empty_table(documents, tokenizer, scratch_dir):
    assert packing.pack_documents(documents([]), tokenizer).collect() == []
    assert training_order.write_training_order(documents([]), tokenizer, os.path.join(scratch_dir, "x")) == 0


def test_slots_are_a_permutation_that_depends_on_the_key():
    for total in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.slots(np.arange(total), total, 7)) == list(range(total))
    one, two = (training_order.slots(np.arange(1000), 1000, k) for k in (1, 2))
    assert (one != two).mean() > 0.9
    assert abs(np.corrcoef(one, np.arange(1000))[0, 1]) < 0.15


def test_shards_hold_every_token_at_its_slot(spark, documents, tokenizer, scratch_dir):
    rows, path = list(enumerate(texts())), os.path.join(scratch_dir, "shards")
    total = training_order.write_training_order(documents(rows).repartition(3), tokenizer, path, length=64, shard_records=100)
    stride = training_order.stride(64)
    shards = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert [os.path.getsize(os.path.join(path, f)) for f in shards[:-1]] == [100 * stride] * (len(shards) - 1)
    with open(os.path.join(path, shards[1]), "rb") as f:  # resuming at slot 142 is one seek
        f.seek(42 * stride)
        assert int.from_bytes(f.read(8), "little") == 142
    got = training_order.read_training_order(spark, path, 64).collect()
    assert sorted(r.slot for r in got) == list(range(total))
    written = sorted(np.concatenate([np.frombuffer(r.ids, "<u2") for r in got]).tolist())
    expected = sorted(i for _, t in rows for i in [*ids_of(tokenizer, t), 2])
    assert len(written) - len(expected) < 3 * 64
    assert sorted(expected + [2] * (len(written) - len(expected))) == written
