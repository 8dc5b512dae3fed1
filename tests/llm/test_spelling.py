import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import spelling
from tests.llm.samples import documents


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(counts, factor=5):
    out = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best is not None and counts[best] >= factor * n else None
        out[w] = (form, n, len(others), counts[form] if form else None)
    roots = {}
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        roots[w] = root
    return {w: (form, roots[w], *rest) for w, (form, *rest) in out.items()}


def vocabulary(n, seed, letters="abeéß"):
    rng = random.Random(seed)
    found = {"".join(rng.choices(letters, k=rng.choice([1, 6, 6, 7, 8, 12]))) for _ in range(n)}
    found |= {w[:3] + rng.choice(letters) + w[3:] for w in list(found)[::3]} | {"x" * 300, "x" * 301}
    return {w: rng.choice([5, 5, 7, 30, 200, 2000]) for w in found}


@pytest.mark.parametrize("cell_words, n", [(20_000, 500), (15, 700)])
def test_equals_comparing_all_words(spark, monkeypatch, cell_words, n):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    counts = vocabulary(n, n)
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain(counts)
    assert len(found) == len(counts)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_search_misses_no_near_word():
    rng = random.Random(1)
    sets = {k: np.frombuffer("".join({"".join(rng.choices("abcdefgh", k=k)) for _ in range(900)}).encode(), np.uint8)
            .reshape(-1, k) for k in (6, 7)}
    for a in (6, 7):
        for b in (6, 7):
            found = {(int(x), int(y)) for xs, ys in spelling.near_pairs(sets[a], sets[b]) for x, y in zip(xs, ys)}
            want = {(i, j) for i, x in enumerate(sets[a]) for j, y in enumerate(sets[b])
                    if near(x.tobytes(), y.tobytes())}
            assert found == want


def test_words_are_runs_of_letters(spark):
    values = ["It's Été, naïve_x ÀBĀc 7th×", None, "", "12"]
    found = spelling.words(documents(spark, values)).collect()
    assert Counter(r.word for r in found) == Counter(["it", "s", "Été", "naïve", "x", "Àb", "c", "th×"])
    assert spelling.frequent_words(spelling.words(documents(spark, ["Abcdef abcdef. " * 3 + "abcde " * 9]))).collect() == [
        ("abcdef", 6)]


def test_no_words_and_only_equal_letters(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).collect() == []
    same = {"".join(random.Random(i).sample("abcdefgh", 8)): 5 for i in range(400)}
    found = spelling.variants(spark.createDataFrame(list(same.items()), "word string, n long")).collect()
    assert {r.word: r.n_near for r in found} == dict.fromkeys(same, 0)
