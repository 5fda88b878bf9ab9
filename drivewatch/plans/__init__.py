"""End-to-end queries and jobs.

Each module holds the ``DataFrame -> DataFrame`` query, the jobs that run it
on a folder of tables (functions of ``(spark, tables_dir)``), and, where a
query's answer can be stated in SQL, that SQL as a constant against views
named after the tables.
"""
