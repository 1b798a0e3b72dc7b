"""Named queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that run a job write to new paths in the cluster's shared folder and return rows read back
from the job's output. Most modules have a companion `_sql` module with equivalent queries in DuckDB SQL.
"""
