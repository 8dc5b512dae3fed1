"""Round trips between tables and changelogs, and agreement between running and
total counts, on random small inputs."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators import changelog as C
from eventide.operators import readings as R
from eventide.operators import words as Wd

readings_st = st.lists(st.tuples(st.sampled_from(["a", "b", "A"]),
                                 st.one_of(st.none(), st.integers(0, 500)),
                                 st.one_of(st.none(), st.sampled_from([0.5, -1.0, 2.0]))),
                       min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(readings_st)
def test_reading_changelog_replays_to_last_reading(spark, rows):
    df = spark.createDataFrame([(i * 2, k, t, m) for i, (k, t, m) in enumerate(rows)],
                               "seq long, id string, timestamp long, measure double")
    order = {"-U": 0, "+I": 1, "+U": 1}
    table = {}
    for r in sorted(R.readings_as_changelog(df).collect(), key=lambda r: (r.seq, order[r.op])):
        if r.op == "-U":
            assert table.pop(r.id) == (r.timestamp, r.measure)
        else:
            assert r.id not in table
            table[r.id] = (r.timestamp, r.measure)
    want = {r.id: (r.timestamp, r.measure) for r in R.last_reading_per_key(df).collect()}
    assert table == want


changes_st = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["+I", "-U", "+U", "-D"]),
                                st.integers(1, 3), st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                      min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(changes_st)
def test_commit_diffs_rebuild_the_keyed_table(spark, rows):
    t = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)
    ch = spark.createDataFrame([(i, c, t, op, k, j) for i, (c, op, k, j) in enumerate(sorted(rows, key=lambda r: r[0]))],
                               "change_seq long, commit_id long, committed_at timestamp, op string, "
                               "id long, json string")
    table = {}
    order = {"-D": 0, "-U": 0, "+U": 1, "+I": 1}
    for r in sorted(C.table_diff_per_commit(ch).collect(), key=lambda r: (r.commit_id, r.id, order[r.op])):
        if r.op in ("-U", "-D"):
            assert table.pop(r.id) == r.json
        else:
            assert r.id not in table
            table[r.id] = r.json
    assert table == {r.id: r.json for r in C.keyed_table(ch).collect()}
    sizes = {r.commit_id: r.rows_held for r in C.table_size_per_commit(ch).collect()}
    assert sizes[max(sizes)] == len(table)


lines_st = st.lists(st.text(alphabet="ab \t", max_size=8), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(lines_st)
def test_last_running_count_equals_total(spark, lines):
    df = spark.createDataFrame([(i, "/d/logs_1.json", s) for i, s in enumerate(lines)],
                               "line_id long, file_path string, record string")
    last = {}
    for r in Wd.running_word_count(df).orderBy("line_id", "pos").collect():
        assert r["count"] == last.get(r.word, 0) + 1
        last[r.word] = r["count"]
    assert last == {r.word: r["count"] for r in Wd.word_count(df).collect()}
