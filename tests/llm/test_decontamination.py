import re

import pytest

from eventide.llm import decontamination
from eventide.llm.decontamination import mark_contaminated
from tests.llm.samples import by_id, documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        for i in range(max(len(w) - 12, 1) if w else 0):
            window = w[i:i + 13]
            for j in range(len(own) - len(window) + 1):
                if own[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    plain = [t for t in texts(80, 3, 60) if t and len(t) > 200]
    passages = [" ".join(plain[i].split()[i:i + 13 + i]) for i in range(8)]
    items = [*enumerate(passages, 5), (1, "two words"), (2, None), (3, "..."), (4, "123"), (5, passages[0].upper())]
    mixed = texts(120, 4) + [p.replace(" ", "\n- ") + " end" for p in passages] + plain[:10]
    docs = documents(spark, mixed)
    found = by_id(mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")))
    contaminated = 0
    for d in docs.collect():
        n, hit, ids, bad = expected(d.text, items)
        r = found[d.doc_id]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (n, hit, ids, bad), d.text
        assert (r.longest > 0) == (hit > 0) and r.longest <= hit
        contaminated += bad
    assert contaminated >= 15


def test_longest_passage_spans_windows(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [f"x {item} y", "w3 w4"])
    rows = mark_contaminated(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()
    assert sorted((r.longest, r.n_hit) for r in rows) == [(0, 0), (40, 40)]


def test_null_and_repeated_ids_with_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    items = [(i, " ".join(f"{c}{j}" for j in range(13))) for i, c in enumerate("abcdefgh")]
    rows = [(None, t) for _, t in items] + [(1, t) for _, t in items] * 2 + [(1, "clean"), (None, "clean")]
    found = mark_contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "longest", "contaminated"]
    names = {t: [str(i)] for i, t in items}
    assert sorted((str(r.doc_id), r.text, r["items"], r.contaminated) for r in found.collect()) == sorted(
        (str(i), t, names.get(t, []), t in names) for i, t in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert mark_contaminated(documents(spark, []), none).collect() == []
    assert [r.contaminated for r in mark_contaminated(documents(spark, ["a b"]), none).collect()] == [False]
