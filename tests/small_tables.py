"""Build small raw tables for tests: any table not given is empty, with its typed schema."""

from __future__ import annotations

from ordermart.sources.tables import RAW_TABLES, RAW_TYPES


def schema_of(name: str) -> str:
    """Columns as the raw files store them: zip prefixes stay strings."""
    return ", ".join(f"{c} {'string' if 'zip_code_prefix' in c else t}" for c, t in RAW_TYPES[name].items())


def tables(spark, **rows):
    """rows: table name -> list of dicts (missing columns are NULL)."""
    out = {}
    for name in RAW_TABLES:
        cols = list(RAW_TYPES[name])
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, schema_of(name))
    return out
