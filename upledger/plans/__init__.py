"""Named queries: functions of ``(spark, data_dir)`` that run a job or report on a data directory.

Queries that persist tables or models also accept a ``work_dir``. If it is set, their output is
kept after the application exits, and a later run resumes a load, reuses a model, or writes its
tables to a new ``run-N`` directory alongside earlier runs. Otherwise, temporary storage is used.

Where a result can be specified exactly, the ``<NAME>_SQL`` constant after the function holds the
DuckDB reference query, and the tests compare the two results.
"""
