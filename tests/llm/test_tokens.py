import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import coder, tokens
from tests.llm.samples import documents, texts


@pytest.mark.parametrize("n, most", [(0, 5), (1, 1), (63, 2), (5000, 3), (20_000, 60_000), (9000, 1)])
def test_coder_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.uint32)
    ids[n // 2:n // 2 + n // 4] = ids[:n // 4]
    assert (coder.decode(coder.encode(ids)) == ids).all()


def test_predictable_ids_take_few_bits():
    ids = np.tile(np.random.default_rng(1).integers(0, 40_000, 50), 2000).astype(np.uint32)
    assert sum(map(len, coder.encode(ids).blocks)) < len(ids)  # under 8 of 16 bits


def test_blocks_learn_from_each_other():
    ids = np.tile(np.random.default_rng(2).permutation(5000), 100).astype(np.uint32)
    coded = coder.encode(ids)
    assert coded.block_ids < 5000  # no block holds an id twice
    assert sum(map(len, coded.blocks)) < len(ids)  # under 8 of 16 bits
    assert (coder.decode(coded) == ids).all()


def test_damage_is_noticed_up_to_the_last_byte():
    coded = coder.encode(np.arange(640, dtype=np.uint32) % 77)
    for at in range(len(coded.blocks[2])):
        bad = bytearray(coded.blocks[2])
        bad[at] ^= 1  # damaged on purpose
        with pytest.raises(ValueError, match="block"):
            coder.decode(coded._replace(blocks=[*coded.blocks[:2], bytes(bad), *coded.blocks[3:]]))


def test_damage_is_noticed():
    coded = coder.encode(np.arange(5000, dtype=np.uint32) % 77)
    bad = bytearray(coded.blocks[3])
    bad[8] ^= 1  # damaged on purpose
    with pytest.raises(ValueError, match="block"):
        coder.decode(coded._replace(blocks=[*coded.blocks[:3], bytes(bad), *coded.blocks[4:]]))


def test_dataset_holds_what_the_tokenizer_gives(spark, monkeypatch):
    monkeypatch.setattr(tokens, "SEGMENT_IDS", 3000)
    odd = ["<|ENDOFTEXT|> <|endoftext|>x", "IT'S We'Re İ Å ΣΑΣ ΣΑΣ. a b\x85c ̈d", "x\ty\r\nz"]
    docs = documents(spark, texts(150, 2) + odd)
    spec = tokens.tokenizer_spec()
    path = tokens.new_work_dir(spark, "test-tokens")
    tokens.write_tokens(docs, path, spec)
    tokenizer, start = Tokenizer.from_str(spec), 0
    found = sorted(tokens.read_tokens(spark, path).collect())
    assert len(found) == docs.count() and spark.read.parquet(path).count() > 3
    for r, d in zip(found, docs.orderBy("doc_id").collect()):
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (d.doc_id, start, len(ids), ids), d.text
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_copies_of_a_long_document(spark, monkeypatch):
    monkeypatch.setattr(tokens, "SEGMENT_IDS", 50)
    docs = documents(spark, ["a b c " * 30, "x"])
    found = sorted(tokens.tokenise(docs.union(docs).union(docs), tokens.tokenizer_spec()).collect())
    assert [(r.doc_id, r.start) for r in found] == [(7, 0), (7, 91), (7, 182), (10, 273), (10, 275), (10, 277)]


def test_empty_table(spark):
    assert tokens.tokenise(documents(spark, []), tokens.tokenizer_spec()).collect() == []


def test_other_tokenizers_are_refused():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f, pytest.raises(ValueError):
        tokens.WordEncoder(f.read())
