"""Predefined queries. Each takes a SparkSession and the source data directory ``sf_dir``, and returns a DataFrame.

Queries whose jobs write output use a new directory under ``spark.checkpoint.dir``; call the job directly
to choose the output path. Each module's companion ``*_sql.py`` defines its exact expected results in DuckDB SQL.
"""
