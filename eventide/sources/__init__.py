"""Readers and table definitions: log directories, append and keyed tables, and
seeded synthetic rows."""
