import json
import re
from datetime import datetime, timezone

from eventide.operators.events import with_events
from eventide.plans import logs

OBJECT = '{"ts":"2026-03-02T08:09:15.848Z","level":"INFO","msg":"a b"}'
# Made-up lines, right and wrong ones.
LINES = [
    OBJECT, f"{OBJECT}\r", f" {OBJECT}\t", f"{OBJECT}\r\r", f"{OBJECT} x", f"{OBJECT}]", f"{OBJECT}}}", f"{OBJECT},{OBJECT}",
    f"{OBJECT}],{OBJECT}", f'{OBJECT},"a":1', f'{OBJECT}],[{OBJECT}', f"[{OBJECT}]", OBJECT.replace("a b", "a\tb"), OBJECT.replace("a b", "a\\tb\\u00e9"),
    OBJECT.replace('"a b"', "5"), OBJECT.replace('"a b"', "null"), OBJECT.replace('"a b"', '["a"]'), OBJECT.replace("INFO", "info"),
    OBJECT.replace("-02T", "-32T"), OBJECT.replace('"msg"', '"x":{"y":[1,{"z":1e5}]},"msg"'), OBJECT.replace('"msg"', '"x":NaN,"msg"'),
    OBJECT.replace('"msg"', '"x":01,"msg"'), OBJECT.replace('"', "'"), OBJECT.replace(',"level":"INFO"', ""),
    OBJECT.replace('"msg"', '"msg":"first","msg"'), "{}", "{", "", " ", "\r", "null", "5",
    "2026-03-02T08:09:15.848Z INFO", "2026-03-02T08:09:15.848Z INFO  ", " \t2026-03-02T08:09:15.848Z\tERROR \t m  n \t",
    "2026-03-02T08:09:15.848Z INFOx", "2026-03-02T08:09:15.848ZINFO a", "2026-02-30T08:09:15.848Z INFO a", "2024-02-29T23:59:59.999Z WARN é x\ny",
    "2026-03-02T24:00:00.000Z INFO a", "2026-03-02T08:09:60.000Z INFO a", "2026-03-02T08:09:15.84Z INFO a", "2026-03-02 08:09:15.848Z INFO a",
    "2026-03-02T08:09:15.848Z INFO a", "2026-03-02T08:09:15.848Z DEBUG a\r", "2026-03-02T08:09:15.848Z DEBUG\r", "x 2026-03-02T08:09:15.848Z INFO a",
]


def refuse(constant):
    raise ValueError(constant)


def plain(line):
    line = line.removesuffix("\r")
    try:
        found = json.loads(line, parse_constant=refuse)
        parts = [found[k] for k in ("ts", "level", "msg")] if isinstance(found, dict) else []
    except (ValueError, KeyError):
        found = re.fullmatch(r"(?s)[ \t]*([^ \t]+)[ \t]+([A-Z]+)(?:[ \t]+(.*))?", line)
        parts = [g or "" for g in found.groups()] if found else []
    if not parts or not all(isinstance(p, str) for p in parts) or parts[1] not in ("DEBUG", "INFO", "WARN", "ERROR"):
        return None
    try:
        time = datetime.strptime(parts[0], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return (time.timestamp(), *parts[1:]) if re.fullmatch(r"[0-9-]{10}T[0-9:]{8}\.[0-9]{3}Z", parts[0]) else None


def shown(event):
    return event and (event.event_time.timestamp(), event.level, event.message)


def test_lines_are_read_as_by_a_plain_parser(spark):
    rows = with_events(spark.createDataFrame(list(enumerate(LINES)), "i long, record string")).collect()
    assert len(rows) == len(LINES)
    for r in rows:
        assert shown(r.event) == plain(r.record), repr(r.record)


def test_events_and_quarantine_hold_every_matching_line(spark, sf001):
    events, rest = logs.parse_into_tables(logs.load_lines(spark, sf001))
    lines = {r.line_id: r.record for r in logs.log_lines_matching(spark, sf001).collect()}
    found = {r.line_id: (r.event_time.timestamp(), r.level, r.message) for r in events.collect()}
    assert found == {i: plain(line) for i, line in lines.items() if plain(line)}
    assert {r.line_id: r.record for r in rest.collect()} == {i: line for i, line in lines.items() if i not in found}
    assert found
