"""Shared comparison helper for table-writing tests."""

from pyspark.sql import DataFrame

from tests.compare import compare_rows


def same_rows(a: DataFrame, b: DataFrame, drop=()):
    """Equal as multisets of rows; doubles may differ by summation order (relative 1e-9)."""
    cols = [c for c in a.columns if c not in drop]
    a, b = a.select(*cols), b.select(*cols)
    missing, extra = compare_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not missing and not extra, (missing[:2], extra[:2])
