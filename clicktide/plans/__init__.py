"""Named jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

Each module groups the jobs of one area. Where a job's result can be stated in
SQL, the module keeps that statement beside the job as a ``*_SQL`` constant
(DuckDB dialect over views named like the tables); the test suite runs both
and compares them.
"""
