"""Named jobs over a folder of landed tables: each takes (spark, base_dir).

Each module pairs its jobs with DuckDB SQL stating the same result where
SQL can state it; the tests run both over the same Parquet files.
"""
