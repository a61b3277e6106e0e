"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the
location, call the underlying job in ``bounceback.plans`` or ``bounceback.streaming`` directly.

Each ``<topic>_sql`` module holds the reference DuckDB SQL for the queries in ``<topic>``. The
SQL is written for clarity, not speed, and the tests check the query results against it.
"""

TOPICS = (
    "cohort",
    "rates",
    "records",
    "modelling",
    "evaluation",
    "fairness",
    "explanation",
    "estimates",
    "streams",
)
