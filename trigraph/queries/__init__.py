"""Predefined jobs over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

They run the operators and jobs with fixed parameters on the tables declared in
:mod:`trigraph.sources.tables`. Any data they write goes to a new directory in shared scratch
space. Where the result can be expressed in SQL, the job is followed by a DuckDB query named
``<JOB>_SQL``, which the tests use as an independent reference implementation.
"""
