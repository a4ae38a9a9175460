"""Queries over a data root: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the tables as ``<name>.parquet``. The functions read the
bronze tables they need with explicit schemas and compose the operators; nothing is
collected to the driver except bounded scalars noted where they occur.
"""
