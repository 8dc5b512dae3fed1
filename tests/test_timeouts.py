"""Silence detection on small hand-made readings, including the edge cases of the
deadline detector, checked against a brute-force event-by-event timer simulation."""

import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators import timeouts as T

SCHEMA = "seq long, id string, timestamp long, measure double"

# Sensor readings of two sensors where sensor1 misses its reading at 200.
F1 = [(0, "sensor0", 0, 0.1), (1, "sensor1", 0, 0.2), (2, "sensor0", 100, 0.3),
      (3, "sensor1", 100, 0.4), (4, "sensor0", 200, 0.5), (5, "sensor0", 300, 0.7),
      (6, "sensor1", 300, 0.8), (7, "sensor0", 400, 0.9), (8, "sensor1", 400, 1.0)]


def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def marker_set(df):
    return sorted((r.id, r.timestamp) for r in df.where("is_timeout").collect())


def simulate(rows, delay, timeout=100):
    """Event-by-event model of a per-key deadline timer under a watermark raised after
    every record: a record resets its key's timer, then the watermark (largest event
    time so far minus delay + 1) fires every timer at or below it if it advanced; the
    end of input fires the rest."""
    timers, heap, out = {}, [], []
    wm, top = None, None
    for seq, key, ts, _ in sorted(rows):
        if ts is None:
            continue
        timers[key] = (ts + timeout, seq)
        heapq.heappush(heap, (ts + timeout, seq, key))
        top = ts if top is None else max(top, ts)
        new_wm = top - delay - 1
        if wm is None or new_wm > wm:
            wm = new_wm
            while heap and heap[0][0] <= wm:
                d, s, k = heapq.heappop(heap)
                if timers.get(k) == (d, s):
                    out.append((k, d))
                    del timers[k]
    out += [(k, d) for k, (d, _) in timers.items()]
    return sorted(out)


def test_gap_rule_on_f1(spark):
    out = T.inactivity_timeout(readings(spark, F1))
    assert out.count() == 12
    assert marker_set(out) == [("sensor0", 500), ("sensor1", 200), ("sensor1", 500)]


def test_replay_rule_on_f1(spark):
    zero = T.replay_timeout(readings(spark, F1), delay=0)
    assert marker_set(zero) == [("sensor0", 500), ("sensor1", 200), ("sensor1", 500)]
    bounded = T.replay_timeout(readings(spark, F1), delay=100)
    assert bounded.count() == 11
    assert marker_set(bounded) == [("sensor0", 500), ("sensor1", 500)]


CASES = {
    "gap equals the timeout": ("a@0 a@100", "a@200", "a@200"),
    "a lone key hides its own gap": ("a@0 a@500", "a@600", "a@100 a@600"),
    "watermark 1 ms short": ("a@0 b@100 a@300", "a@400 b@200", "a@100 a@400 b@200"),
    "watermark reaches the deadline": ("a@0 b@101 a@300", "a@100 a@400 b@201", "a@100 a@400 b@201"),
    "deadline moves backwards": ("a@300 a@100", "a@200", "a@200 a@400"),
    "a late row still times out": ("b@500 a@50 b@600", "a@150 b@700", "a@150 b@700"),
    "an overdue timer is cancelled": ("b@500 a@50 a@60", "a@160 b@600", "a@160 b@600"),
}


def parse(text):
    return [(i, t.split("@")[0], int(t.split("@")[1]), 1.0) for i, t in enumerate(text.split())]


def as_pairs(text):
    return sorted((t.split("@")[0], int(t.split("@")[1])) for t in text.split())


def test_edge_cases(spark):
    for name, (inp, replay, gap) in CASES.items():
        rows = readings(spark, parse(inp))
        assert marker_set(T.replay_timeout(rows, delay=0)) == as_pairs(replay), name
        assert marker_set(T.inactivity_timeout(rows)) == as_pairs(gap), name
        assert simulate(parse(inp), 0) == as_pairs(replay), name


def test_nulls_pass_through_and_real_markers_stay_readings(spark):
    rows = [(0, "a", None, 1.0), (1, "a", 0, -1.0), (2, "A", 50, float("nan")), (3, "a ", 10, None)]
    out = T.inactivity_timeout(readings(spark, rows))
    got = out.where("not is_timeout").orderBy("seq").collect()
    assert [r.seq for r in got] == [0, 1, 2, 3]
    assert got[1].measure == -1.0
    assert marker_set(out) == [("A", 150), ("a", 100), ("a ", 110)]


events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 800)),
                  min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(events, st.sampled_from([0, 50, 100, 300]))
def test_replay_rule_matches_timer_simulation(spark, evs, delay):
    rows = [(i * 3, k, t, 0.5) for i, (k, t) in enumerate(evs)]
    got = marker_set(T.replay_timeout(readings(spark, rows), delay=delay))
    assert got == simulate(rows, delay)


@settings(max_examples=15, deadline=None)
@given(events)
def test_gap_rule_matches_sorted_scan(spark, evs):
    rows = [(i, k, t, 0.5) for i, (k, t) in enumerate(evs)]
    want = []
    for key in {k for k, _ in evs}:
        ts = sorted((t, s) for s, k, t, _ in rows if k == key)
        for (t, _), nxt in zip(ts, ts[1:] + [None]):
            if nxt is None or nxt[0] - t > 100:
                want.append((key, t + 100))
    assert marker_set(T.inactivity_timeout(readings(spark, rows))) == sorted(want)


def test_sessions_and_uptime(spark):
    rows = parse("a@0 a@50 a@150 a@400 a@400 b@10")
    sessions = {(r.id, r.session_start): (r.session_end, r.readings)
                for r in T.activity_sessions(readings(spark, rows)).collect()}
    assert sessions == {("a", 0): (150, 3), ("a", 400): (400, 2), ("b", 10): (10, 1)}
    up = {r.id: (r.active_ms, r.uptime) for r in T.uptime(readings(spark, rows)).collect()}
    assert up["a"] == (350, 350 / 500)
    assert up["b"] == (100, 1.0)


def simulate_periodic(rows, delay, every, timeout=100):
    """Like ``simulate``, but the watermark is raised only between stretches of arrival."""
    timers, out, wm, top, stretch = {}, [], None, None, None
    for seq, key, ts, _ in sorted(rows):
        if ts is None:
            continue
        if stretch is not None and seq // every != stretch and (wm is None or top - delay - 1 > wm):
            wm = top - delay - 1
            for k in [k for k, d in timers.items() if d <= wm]:
                out.append((k, timers.pop(k)))
        stretch = seq // every
        timers[key] = ts + timeout
        top = ts if top is None else max(top, ts)
    return sorted(out + list(timers.items()))


def test_periodic_watermark_equals_event_model(spark):
    import random

    for seed in range(4):
        rng = random.Random(seed)
        rows = [(i * 2, f"s{rng.randrange(6)}", rng.choice([None, *[i * 9 + rng.randint(-400, 40)] * 30]), 0.0)
                for i in range(500)]
        for every in (1, 7, 60):
            out = T.replay_timeout(readings(spark, rows), 100, advance_every=every)
            assert marker_set(out) == simulate_periodic(rows, 100, every)
