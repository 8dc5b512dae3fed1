"""Encodings for message-topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_key_bytes(c: str | Column) -> Column:
    """8-byte big-endian two's-complement encoding of a long (a raw topic key)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def utf8_bytes(c: str | Column) -> Column:
    """UTF-8 bytes of a string, byte for byte; null stays null."""
    return F.encode(_col(c), "UTF-8")


def json_bytes(*cols: str | Column) -> Column:
    """UTF-8 JSON object of the given columns, writing nulls as JSON null."""
    return F.encode(F.to_json(F.struct(*[_col(c) for c in cols]),
                              {"ignoreNullFields": "false"}), "UTF-8")
