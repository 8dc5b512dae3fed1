"""Column expressions: each returns a ``Column`` and runs inside whole-stage code generation."""
