import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.texts import byte_letters
from tests.llm.samples import by_id, documents, texts

SPACED = ["a  b", " a", "a ", "a \n b", "\n a\t \nb", "x  y", "a\n\n  b", "  ", "it's  'tis", "under▁score",
          "a\n b", "tab\t b \tc", "12 345 6", "don't <|endoftext|> </s> <s>"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        return f.read(), g.read()


def plain(values, byte_spec, model):
    """Groups and links of each text, from whole texts and byte by byte."""
    first = Tokenizer.from_str(byte_spec)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    letters = byte_letters()
    out = []
    for text in values:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            as_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
            as_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                    else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(as_a) == b"".join(as_b) == (" " + text).encode():
                ends_a, ends_b = np.cumsum([len(x) for x in as_a]), np.cumsum([len(x) for x in as_b])
                start = 0
                for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
                    groups.append(([i for i, e in zip(a, ends_a) if start < e <= end],
                                   [i for i, e in zip(b, ends_b) if start < e <= end]))
                    start = end
        out.append(groups)
    return out


@pytest.mark.parametrize("block_bytes, fan", [(1 << 28, 32), (20_000, 2)])
def test_equals_plain_alignment(spark, monkeypatch, files, block_bytes, fan):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "FAN", fan)
    docs = documents(spark, texts(60, 3) + SPACED)
    rows = docs.collect()
    groups = plain([r.text for r in rows], *files)
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    held = Counter(pair for pairs in links for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    found = by_id(alignment.align(docs, *files))
    assert len(found) == len(rows)
    for r, g, pairs in zip(rows, groups, links):
        got = found[r.doc_id]
        assert got.groups == ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in g), r.text
        assert (got.n_a, got.n_b) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert (got.n_groups, got.n_links) == (len(g), len(pairs))
        assert got.count_sum == sum(held[p] for p in pairs)
        assert got.n_best == sum(held[p] == most[p[0]] for p in pairs)


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 63, 5000):
        keys = np.random.default_rng(n).choice(1 << 31, n, replace=False)
        found = alignment.PerfectHash(keys)
        assert sorted(found.numbers(keys).tolist()) == list(range(n))
        table = alignment.PairCounts(found, keys[np.argsort(found.numbers(keys))], np.full(n, 6))
        strange = np.setdiff1d(np.arange(1000), keys)
        assert n == 0 or not table.find(strange)[0].any()


def test_no_documents_and_unnamed_ones(spark, files):
    assert alignment.align(documents(spark, []), *files).collect() == []
    rows = [(None, "a b", 1), (None, "a b", 2), (4, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(2)
    found = alignment.align(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 2, 4), (0, 2, 4), (4, 0, 0)]
