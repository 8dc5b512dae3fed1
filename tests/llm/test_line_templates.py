import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from eventide.llm.line_templates import drop_recurring_lines
from tests.llm.samples import by_id, documents, texts


def test_templates_with_variable_fields_are_dropped(spark):
    names = "ada bob cyd dan eve fay gus hal ivy jon kim lea".split()
    # Made-up log and licence lines around made-up prose.
    body = texts(12, 8)[:12]
    values = [f"{b or 'x'}\nLogin by {n} from host 10.0.0.{i}\nAll rights reserved by nobody at all\nshort line"
              for i, (b, n) in enumerate(zip(body, names))]
    rows = by_id(drop_recurring_lines(documents(spark, [*values, None, "", "Login by zed from host 10.9.9.9"])))
    for i, (b, r) in enumerate(zip(body, (rows[k * 3 + 7] for k in range(12)))):
        assert r.text == f"{b or 'x'}\nshort line" and r.n_dropped == 2 and r.n_lines == r.text.count("\n") + 3
    assert rows[12 * 3 + 7].text is None and rows[12 * 3 + 7].n_lines == 0
    assert rows[13 * 3 + 7].text == "" and rows[14 * 3 + 7].text == ""  # all of it was boilerplate


def test_prose_and_repeats_within_a_document_stay(spark):
    values = [t for t in dict.fromkeys(texts(300, 9)) if t] + ["the same line of words again\n" * 50]
    docs = documents(spark, values)
    before = {r.doc_id: r.text for r in docs.collect()}
    rows = by_id(drop_recurring_lines(docs, min_docs=10))
    assert {i: r.text for i, r in rows.items()} == before


def test_any_token_with_a_digit_is_variable(spark):
    # Made-up page footers; no number comes twice at its place.
    values = [f"text {'abcdefghijkl'[i]}\nPage {i * 9 + 1} of {i * 13 + 7} in this archive" for i in range(12)]
    rows = by_id(drop_recurring_lines(documents(spark, values)))
    assert [rows[i * 3 + 7].text for i in range(12)] == [v.split("\n")[0] for v in values]


def test_a_leaf_holds_many_templates(spark):
    # Made-up notices: 15 repeated as they are and 15 with a name, all with the same beginning.
    plain = [f"Posted by {c * 3} {c * 4} {c * 5} {c * 6}" for c in "abcdefghijklmno"]
    named = "Posted by {0} {1}- {1}{1}- {1}{1}{1}-"
    names = [a + b for a in "abcdefghijkl" for b in "abcdefghijklmno"]
    values = [f"{n} one\n{plain[i % 15]}" for i, n in enumerate(names)]
    values += [f"{n} two\n{named.format(n, 'pqrstuvwxyzabcd'[i % 15])}" for i, n in enumerate(names)]
    rows = by_id(drop_recurring_lines(documents(spark, values)))
    assert [rows[i * 3 + 7].text for i in range(len(values))] == [v.split("\n")[0] for v in values]


def test_lines_recur_by_length(spark):
    # Made-up lines: (line, number of documents that have it, whether it is dropped).
    long = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 23:][:3] * 2 for i in range(40))
    cases = [(long, 2, True), (long + " once", 1, False), ("a line of some words", 9, False),
             ("Some rights kept.", 60, True), ("Some rights", 20, False), ("", 60, False),
             ("本站内容仅供个人学习使用", 12, True), ("本站内容", 9, False), ("長い" * 40, 2, True)]
    values = [[f"第{i}页共{i + 7}页"] * (i < 12) + [c for c, n, _ in cases if i < n] for i in range(60)]
    rows = by_id(drop_recurring_lines(documents(spark, ["\n".join(v) for v in values])))
    stay = {c for c, _, dropped in cases if not dropped}
    for i, v in enumerate(values):
        assert rows[i * 3 + 7].text == "\n".join(x for x in v if x in stay)


def test_empty_table(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_rows_count_whatever_their_ids_and_columns(spark):
    # Made-up footers in rows without ids, with one id for all, and with columns named like the job's own.
    rows = [(None if i % 2 else 5, f"text {c}\nPlease read the rules first", i, "x") for i, c in enumerate("abcdefghijkl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line long, drop string")
    found = drop_recurring_lines(docs.withColumns({"_row": F.lit(1), "doc": F.lit(2), "n_lines": F.lit(9)})).collect()
    assert sorted((r.line, r.doc_id, r.text, r.n_lines, r.n_dropped, r["drop"], r["_row"], r.doc) for r in found) == [
        (i, d, t.split("\n")[0], 2, 1, "x", 1, 2) for d, t, i, _ in rows]


def test_word_for_word_repeats_equal_a_plain_count(spark):
    rng = random.Random(3)
    # Made-up lines; each begins with a word of its own, so that none shares a template.
    pool = [f"{a}{b} {'zyxwv'[i % 5] * 3} {b}{a} {a * 3}{b}" for i, (a, b) in enumerate(product("abcdefgh", "ijklmn"))]
    values = ["\n".join(rng.choices(pool[:rng.choice([6, 20, 48])], k=rng.randint(1, 9))) for _ in range(80)]
    seen = Counter(line for v in values for line in set(v.split("\n")))
    rows = by_id(drop_recurring_lines(documents(spark, values)))
    assert 0 < sum(n >= 10 for n in seen.values()) < len(seen)
    for i, v in enumerate(values):
        assert rows[i * 3 + 7].text == "\n".join(x for x in v.split("\n") if seen[x] < 10)
