"""Log lines as events with a time, a level and a message.

A line is an event if it is a JSON object whose members ``ts``, ``level`` and ``msg`` are strings, or
plain text: a time, a level and perhaps a message, with spaces or tabs between them. Times are UTC,
to the millisecond. JSON is read strictly, and a time that the calendar or the clock doesn't have
makes no event. One carriage return at the end of a line is not part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
PLAIN = rf"(?s)\A[ \t]*({TIME})[ \t]+({'|'.join(LEVELS)})(?:[ \t]+(.*))?\z"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MEMBERS = ("ts", "level", "msg")


def _json_members(line: Column) -> Column:
    """The string members of a line that is one JSON object, else null.

    A parser stops once a value is complete and ignores what follows. The line is therefore read
    twice, as the element of an array and as the member of an object. No text that goes on after an
    object can pass as both.
    """
    fields = ", ".join(f"{m}: variant" for m in MEMBERS)
    element = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{fields}>>", STRICT)
    member = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), "line struct<ts: string>", STRICT)
    found = F.get(element, F.lit(0))
    strings = F.lit(True)
    for m in MEMBERS:
        strings = strings & F.coalesce(F.schema_of_variant(found[m]) == "STRING", F.lit(False))
    good = (F.size(element) == 1) & member["line"].isNotNull() & strings
    return F.when(good, F.struct(*[found[m].cast("string").alias(m) for m in MEMBERS]))


def _event(ts: Column, level: Column, message: Column) -> Column:
    """An event, or null if its time or level is none."""
    time = F.when(ts.rlike(rf"\A{TIME}\z"), F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))
    event = F.struct(time.alias("event_time"), level.alias("level"), message.alias("message"))
    return F.when(time.isNotNull() & level.isin(*LEVELS), event)


def with_events(lines: DataFrame, record: str = "record") -> DataFrame:
    """Add ``event`` (event_time, level, message), null for lines that are none."""
    line = F.regexp_replace(record, r"\r\z", "")
    # Only an object can be an event in JSON, so most plain lines never reach the parser.
    members = F.when(line.rlike(r"\A[ \t\r\n]*\{"), _json_members(line))
    parts = [F.regexp_extract(line, PLAIN, i) for i in (1, 2, 3)]
    return (lines.withColumn("_members", members)
            .withColumn("event", F.coalesce(_event(*[F.col("_members")[m] for m in MEMBERS]), _event(*parts)))
            .drop("_members"))
