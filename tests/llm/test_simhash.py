import random
import re

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash
from eventide.llm.graph import components
from eventide.llm.simhash import gray_rank, keep_one_of_each, linked, near_duplicates
from tests.llm.samples import by_id, documents, texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(ids, codes, most):
    """Smallest id reachable from each, by comparing all pairs."""
    out = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, codes):
            low = min(out[b] for b, y in zip(ids, codes) if (x ^ y).bit_count() <= most)
            changed |= low < out[a]
            out[a] = min(out[a], low)
    return out


@pytest.mark.parametrize("group_rows", [8192, 8])
def test_equals_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    docs = documents(spark, texts(250, 5))
    rows = by_id(near_duplicates(docs))
    want = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: r.simhash % 2**64 for i, r in rows.items()} == want
    assert {i: r.component_id for i, r in rows.items()} == groups(sorted(want), [want[i] for i in sorted(want)], 4)
    assert len({r.component_id for r in rows.values()}) < 240
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}


def test_null_and_repeated_ids_keep_one_of_each(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(5, a), (5, a), (None, b), (None, b), (3, c), (7, c), (7, d), (None, d)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, a), (None, b), (3, c), (7, d)}
    assert kept.count() == 4


@pytest.mark.parametrize("n, centres, flips", [(1, 1, 0), (9, 1, 3), (700, 700, 0), (900, 5, 5), (1500, 60, 9)])
def test_index_finds_every_group(n, centres, flips):
    rng = random.Random(n)
    middle = [rng.getrandbits(64) for _ in range(centres)]
    codes = {c for c in middle}
    while len(codes) < n:
        c = rng.choice(middle)
        for _ in range(rng.randint(0, flips)):
            c ^= 1 << rng.randrange(64)
        codes.add(c if flips else rng.getrandbits(64))
    codes = np.array(sorted(codes, key=lambda c: hash((c, 1))), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    label = np.arange(len(codes))
    for _ in range(len(codes)):
        new = np.where(near, label, len(codes)).min(1)
        if (new == label).all():
            break
        label = new
    found = linked(codes, 4)
    assert len({*zip(label.tolist(), found.tolist())}) == len({*label.tolist()}) == len({*found.tolist()})


def test_gray_rank():
    i = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(i ^ (i >> np.uint64(1))) == i).all()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)} | {200: 200, 300: 200}
    assert found == want
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
