"""Made-up documents for the tests: odd rows, copies and near copies of random word texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "one", "Two words", "ÉÀ été — 日本語 のテスト", "a\u00a0b\x0bc\x1fd", "🙂 🙂",
       "<|endoftext|> 'S don't 123 4.5", "A a A a A a A a", "x" * 3000]


def texts(n: int, seed: int = 1, vocabulary: int = 400) -> list:
    """Random texts, some equal, some edited or cut copies of others, and the odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(vocabulary)]
    out: list = []
    for _ in range(n):
        kind = rng.random()
        if out and kind < 0.1:
            out.append(rng.choice(out))
        elif out and kind < 0.3:
            copy = rng.choice(out).split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy[rng.choice([0, 0, 3]):] or ["x"]))
        else:
            out.append("".join(rng.choice(words).title() + rng.choice([" ", " ", " ", ". ", "\n"])
                               for _ in range(rng.randint(3, 150))).strip())
    out += ODD
    rng.shuffle(out)
    return out


def documents(spark, values: list, **columns):
    """A documents table of these texts, with ids that leave gaps."""
    n = len(values)
    rows = [(i * 3 + 7, t, columns.get("lang", [None] * n)[i],
             columns.get("source", ["s"] * n)[i], len(t or "")) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    out = {r[id_col]: r for r in rows}
    assert len(out) == len(rows)
    return out


__all__ = ["ODD", "SCHEMA", "by_id", "documents", "texts"]
