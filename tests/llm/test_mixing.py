import random
import re

import pytest

from eventide.llm.mixing import emit_copies, mix_sources
from tests.llm.samples import by_id, documents, texts

WEIGHTS = (5, 2, 1)


def targets(sizes: dict, most: float = 3.0) -> dict:
    """Deal all words by weight; hold what is above its limit and deal the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    held, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in held]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return held | share
        held |= {s: most * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(held.values())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_words_taken(spark, seed):
    rng = random.Random(seed)
    values = texts(1500, seed)
    names = ["b", "a", "Z", "é", None, "tiny", "\U0001f600", "\uffee"]
    source = rng.choices(names, [40, 5, 5, 5, 5, 1, 3, 3], k=len(values))
    docs = documents(spark, values, source=source)
    rows = by_id(mix_sources(docs, WEIGHTS))
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    sums = {s: sum(size[i] for i in rows if rows[i].source == s) for s in set(source)}
    want = targets(sums)
    for i, r in rows.items():
        assert r["size"] == size[i] and r.source_size == sums[r.source] and r.taken <= 3 * size[i]
        assert r.target == pytest.approx(want[r.source])
    for s in sums:
        taken = sum(r.taken for r in rows.values() if r.source == s)
        assert abs(taken - want[s]) <= max(0.05 * want[s], 200)
    assert {i: r.taken for i, r in by_id(mix_sources(docs.repartition(5), WEIGHTS)).items()} == {
        i: r.taken for i, r in rows.items()}


def test_copies_are_emitted(spark):
    docs = documents(spark, texts(100), source=["a" if i % 9 else "b" for i in range(112)])
    mixed = mix_sources(docs, (1, 3))
    out = emit_copies(mixed, docs.columns)
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in mixed.collect())


def test_empty_table_and_texts_without_words(spark):
    assert mix_sources(documents(spark, []), WEIGHTS).collect() == []
    rows = mix_sources(documents(spark, [None, "", " "]), WEIGHTS).collect()
    assert [(r["size"], r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 3
