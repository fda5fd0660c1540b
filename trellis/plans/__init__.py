"""End-to-end jobs and named reports over a folder of input tables.

Every report is a function ``(spark, tables_dir, ...)`` returning a
DataFrame; the jobs return a small result object holding DataFrames and the
scalar figures they report.
"""
