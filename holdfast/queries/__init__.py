"""Built-in queries: functions that take a SparkSession and a data folder and return a DataFrame.

The folder contains the tables defined in `holdfast.sources.tables`, each as `<name>.parquet`.
Queries that run a job write its output to a new scratch folder on shared storage. The `*_sql`
modules provide DuckDB reference SQL for the exact results, and the tests compare the two.
"""
