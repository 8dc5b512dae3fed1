"""Text expressions: log-path filtering and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files whose full path matches this pattern are log files to read. The dot is not
# escaped, so it matches any character (``logs_7xjson`` is taken).
LOG_PATH_PATTERN = "/.*/logs_[0-9]+.json"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_matches(path: str | Column, pattern: str = LOG_PATH_PATTERN) -> Column:
    """True when the whole path matches ``pattern`` (case-sensitive)."""
    return _col(path).rlike(f"^(?:{pattern})$")


def strip_uri_scheme(path: str | Column) -> Column:
    """``file:/a/b`` or ``file:///a/b`` becomes ``/a/b``; other paths are unchanged."""
    return F.regexp_replace(_col(path), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")


def split_words(line: str | Column) -> Column:
    """Split a line at every single space, as ``String.split(" ")`` does.

    Leading and interior empty tokens are kept, trailing ones dropped: ``""`` gives
    one empty token and a line of spaces gives none. Tabs, carriage returns, case
    and punctuation stay in the tokens. A null line gives no tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), F.array().cast("array<string>"))
            .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
