"""Built-in reports over a directory of tables. Each report is a function of ``(spark, data_dir)``.

A ``<REPORT>_SQL`` constant next to a report holds its DuckDB reference query. The tests compare their results.
"""
