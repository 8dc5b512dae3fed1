import re

from pyspark.sql import functions as F

from eventide.llm.fingerprints import edited_paragraphs, likeness, root, sections
from tests.llm.samples import documents, texts


def pair(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    return df.select("*", sections(F.col("a")).alias("sa"), sections(F.col("b")).alias("sb"))


def test_roots_are_equal_only_for_equal_texts(spark):
    rows = documents(spark, texts(400, 6)).select("text", root(sections(F.col("text"))).alias("root")).collect()
    assert len({r.root for r in rows}) == len({r.text or "" for r in rows})
    assert len({(r.text or "", r.root) for r in rows}) == len({r.root for r in rows})


def test_edits_are_located(spark):
    a = "one\ntwo\n\nthree\nfour\n\nfive"
    for b, want in ((a, []), (a.replace("four", "4"), [(1, 1)]), (a + "\nsix", [(2, 1)]),
                    (a.replace("\n\nfive", ""), [(2, 0)])):
        found = pair(spark, a, b).select(edited_paragraphs(F.col("sa"), F.col("sb")).alias("at")).first().at
        assert [tuple(x) for x in found] == want


def test_likeness(spark):
    like = lambda a, b: pair(spark, a, b).select(likeness(F.col("sa"), F.col("sb"))).first()[0]
    text = " ".join(f"Sentence number {i}." for i in range(90))
    assert like(text, text) == like(None, "") == 1.0
    assert 0.6 < like(text, text[:len(text) * 2 // 3] + "Else. " * 50) < 0.9
    assert like(text, "Other words. Nothing alike.") == 0.0
    assert 0 < like("a. b. ", "b. a. ") < 1
    assert 0.4 < like("x" * 30 + "word" * 600, "x" * 30 + "word" * 400 + "else" * 200) < 1
    assert like("", "\n") == 0.0 and like("a", "a\n") < 1


def test_likeness_equals_a_count_of_shared_sentences(spark):
    sentences = lambda t: {x for line in t.split("\n") for x in re.split(r"(?<=[.!?] )", line)} - {""}
    values = [t for t in texts(200, 12) if t and max(map(len, sentences(t) or {""})) < 160]
    rows = spark.createDataFrame(list(zip(values, values[1:])), "a string, b string")
    trees = rows.select("*", sections(F.col("a")).alias("sa"), sections(F.col("b")).alias("sb"))
    for r in trees.select("a", "b", likeness(F.col("sa"), F.col("sb")).alias("like")).collect():
        a, b = sentences(r.a), sentences(r.b)
        total = max(len(a) + len(b), 1)
        want = 1.0 if r.a == r.b else min(2 * len(a & b) / total, 1 - 1 / (total + 1))
        assert abs(r.like - want) < 1e-12
