"""Predefined batch jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns its
main result. Jobs that write tables, models or reports also take ``output_dir``. The ``sql``
directory reimplements the jobs with deterministic results in DuckDB as an independent check.
"""
