import hashlib

import pytest

from eventide.llm import repeats
from eventide.llm.repeats import remove_repeats
from tests.llm.samples import by_id, documents, texts

WIDTH = 100


def expected(docs: list) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - WIDTH + 1):
            string = data[i:i + WIDTH]
            if string in seen:
                gone[i:i + WIDTH] = [True] * WIDTH
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize("shard_bytes, seed", [(8 << 20, 1), (5000, 2), (20_000, 3)])
def test_equals_brute_force(spark, monkeypatch, shard_bytes, seed):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    values = texts(250, seed)
    passage = next(t for t in values if t and len(t) > 400)
    # Passages around the limit, moved, cut and joined, with periodic and exact-length cases.
    values += [f"{'q' * i}{passage[i:i + n]}{'z' * (i % 7)}" for i in range(30) for n in (98, 99, 100, 101, 180)]
    values += ["ab" * 120, "ab" * 49, "x" * 100, "x" * 99, passage + passage]
    docs = documents(spark, values)
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    found = {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in by_id(remove_repeats(docs)).items()}
    assert found == want
    assert sum(v[1] > 0 for v in want.values()) > 80


def test_empty_table_and_empty_texts(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert [tuple(r)[1:4] for r in remove_repeats(documents(spark, [None, ""])).collect()] == [(0, 0, 0)] * 2
