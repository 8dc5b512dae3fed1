"""Approximate jobs stay within their stated error against exact DuckDB answers, on
the regular tables and the small ones with nulls and repeats."""

import pytest

from eventide.plans import freshness, logs, sensors
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_sensors(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.window_start.timestamp(): r.approx_sensors
           for r in sensors.active_sensors_approx(spark, base).collect()}
    exact = duck(base, """SELECT "timestamp" // 60000 * 60 AS m, count(DISTINCT id) AS n
                          FROM sensor_readings WHERE "timestamp" IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for m, n in zip(exact["m"], exact["n"]):
        est = got[float(m)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def _rank_ok(values, v, q, slack):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= (q - slack) * n - 1e-9 and lt <= (q + slack) * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_measure_quantiles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.id: r for r in sensors.measure_quantiles_approx(spark, base).collect()}
    pdf = duck(base, "SELECT id, measure FROM sensor_readings WHERE measure IS NOT NULL AND NOT isnan(measure)")
    for key, grp in pdf.groupby("id"):
        vals = sorted(grp["measure"])
        row = got[key]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, v, q, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_suggested_timeout(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.id: r for r in sensors.suggested_timeout(spark, base).collect()}
    pdf = duck(base, """SELECT id, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) - "timestamp" AS g
                        FROM sensor_readings WHERE "timestamp" IS NOT NULL""").dropna()
    assert set(got) == set(pdf["id"])
    for key, grp in pdf.groupby("id"):
        gaps = sorted(grp["g"])
        assert got[key].gaps == len(gaps)
        n = len(gaps)
        v = got[key].p99_gap_ms
        assert sum(1 for x in gaps if x <= v) >= 0.98 * n - 1e-9
        assert sum(1 for x in gaps if x < v) <= n


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.hour_start.timestamp(): r for r in freshness.freshness_lag_quantiles(spark, base).collect()}
    pdf = duck(base, """SELECT epoch_ms(committed_at) // 3600000 * 3600 AS h,
                               epoch_us(committed_at) // 1000 - epoch_us(event_time) // 1000 AS lag
                        FROM append_rows WHERE event_time IS NOT NULL""")
    assert len(got) == pdf["h"].nunique()
    for h, grp in pdf.groupby("h"):
        lags = sorted(grp["lag"])
        row = got[float(h)]
        assert row.n == len(lags)
        for q, v in ((0.5, row.p50_lag_ms), (0.95, row.p95_lag_ms), (0.99, row.p99_lag_ms)):
            assert _rank_ok(lags, v, q, 0.01)


WORDS = """WITH l AS (SELECT * FROM log_lines WHERE regexp_full_match(file_path, '/.*/logs_[0-9]+.json'))
SELECT unnest(CASE WHEN record <> '' AND rtrim(record, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(record, ' '), ' ') END) AS word FROM l"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_and_heavy_hitters(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = duck(base, f"SELECT word, count(*) AS c FROM ({WORDS}) GROUP BY word")
    n = int(exact["c"].sum())
    row = logs.distinct_words_approx(spark, base).first()
    assert row.tokens == n
    assert abs(row.approx_words - len(exact)) <= 0.02 * len(exact)
    hh = {r.word: r.approx_count for r in logs.heavy_hitter_words(spark, base).collect()}
    counts = dict(zip(exact["word"], exact["c"]))
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(hh)
    assert all(counts[w] >= 0.0009 * n and abs(hh[w] - counts[w]) <= 0.0001 * n for w in hh)


def test_synthetic_rows_are_seeded(spark, data_root):
    base = f"{data_root}/sf0.001"
    a = freshness.synthetic_append_rows(spark, base, seed=7)
    rows = a.collect()
    assert len(rows) == duck(base, "SELECT count(*) AS n FROM append_rows")["n"][0]
    assert all(len(r.random_text) == 100 and r.event_time is not None for r in rows)
    lo, hi = 1772438400, 1772445600
    assert all(lo <= r.event_time.timestamp() < hi for r in rows)
    again = freshness.synthetic_append_rows(spark, base, seed=7).repartition(5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    other = freshness.synthetic_append_rows(spark, base, seed=8).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, rows))
