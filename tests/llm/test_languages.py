import random
import unicodedata

from corpus_pipeline import known_language
from eventide.llm.languages import identify, learn_profiles
from tests.llm.samples import ODD, by_id, documents


def made_up(seed: int, letters: str, n: int) -> list:
    """Texts of a made-up language: words of syllables over the given letters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(n)]


def test_held_out_texts_are_named_correctly(spark):
    langs = {"aa": made_up(1, "abcdefgh", 200), "bb": made_up(2, "efghijkl", 200), "çç": made_up(3, "éüañsde", 200)}
    train = documents(spark, [t for v in langs.values() for t in v[:150]],
                      lang=[k for k, v in langs.items() for _ in v[:150]])
    profiles = learn_profiles(train)
    assert list(profiles) == ["aa", "bb", "çç"]
    test = documents(spark, [t for v in langs.values() for t in v[150:]],
                     lang=[k for k, v in langs.items() for _ in v[150:]])
    rows = by_id(identify(test, profiles)).values()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 < r.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(spark):
    odd = [*ODD, "12 34 --- !!", "a"]
    profiles = learn_profiles(documents(spark, ["abc abc", None], lang=["xx", "yy"]))
    assert list(profiles) == ["xx"]
    for r in identify(documents(spark, odd), profiles).collect():
        letter = any(unicodedata.category(c)[0] == "L" for c in r.text or "")
        assert (r.lang_pred == "xx") == letter and 0 <= r.score <= 1, r.text


def test_nothing_learnt_and_empty_table(spark):
    assert learn_profiles(documents(spark, ["a", "b"])) == {}
    assert {(r.lang_pred, r.score) for r in identify(documents(spark, ["a", None]), {}).collect()} == {("und", 0.0)}
    assert identify(documents(spark, []), {}).collect() == []


def test_unlabelled_texts_stay_in_the_pipeline(spark):
    docs = documents(spark, ["some words", "日本語", "é", None, "", "12 -- !"])
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"some words", "日本語", "é"}
