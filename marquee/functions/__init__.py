"""Column expressions: each takes and returns a ``Column`` and stays inside
Spark's generated code (no Python UDFs)."""
