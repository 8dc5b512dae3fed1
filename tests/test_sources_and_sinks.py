from pyspark.sql import types as T

from eventide.operators.words import distinct_words_approx
from eventide.session import new_work_dir
from eventide.sources.logs import read_log_directory
from eventide.sources.synthetic import synthetic_rows
from eventide.streaming.sinks import fan_out, print_sink, topic_sink


def test_log_scan_reads_every_matching_path(spark, tmp_path):
    for name in ("logs_12/json", "logs_3.json", "other.json"):
        path = tmp_path / "var" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("one\ntwo\n")
    found = read_log_directory(spark, f"file://{tmp_path}").collect()
    assert sorted((r.file_path.rpartition("/var/")[2], r.line_no) for r in found) == [
        ("logs_12/json", 1), ("logs_12/json", 2), ("logs_3.json", 1), ("logs_3.json", 2)]


def test_both_sinks_get_every_row(spark):
    path = new_work_dir(spark, "sinks")
    rows = spark.range(500).selectExpr("id", "if(id % 7 = 0, null, id) as value")
    sink = fan_out({"print": print_sink(f"{path}/printed"), "topic": topic_sink("t", f"{path}/topic")})
    for _ in range(2):  # a repeated batch replaces its output
        sink(rows, 3)
    assert spark.read.text(f"{path}/printed").count() == spark.read.parquet(f"{path}/topic").count() == 500


def test_synthetic_numbers_of_every_size(spark):
    kinds = [T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType(), T.DecimalType(9, 2), T.DecimalType(38, 20)]
    schema = T.StructType([T.StructField(f"c{i}", k) for i, k in enumerate(kinds)])
    rows = synthetic_rows(spark, schema, 2000).collect()
    assert all(v is not None for r in rows for v in r) and min(r.c2 for r in rows) < 0 < max(r.c3 for r in rows)
    assert len({r.c1 for r in rows}) > 1990 and len({r.c4 for r in rows}) > 1990


def test_the_empty_token_is_a_word(spark):
    lines = spark.createDataFrame([("/a/logs_1.json", " a b")], "file_path string, record string")
    assert round(distinct_words_approx(lines).first().approx_words) == 3
