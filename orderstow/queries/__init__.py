"""Built-in queries. Each takes a session and a directory of tables (see ``sources.tables``) and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job in ``plans`` or
``streaming`` directly to choose the location. Each ``*_SQL`` constant is the DuckDB reference SQL for the matching
query, used to verify its result independently.
"""
