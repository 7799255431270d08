"""Predefined plans that run the jobs and operators on a snapshot (a directory of Parquet tables).

Every plan is a function ``(spark, data_dir) -> DataFrame``. A plan that needs a topic, a serving table or a data lake
restores it from the snapshot into the shared workspace, so the snapshot itself is never modified.

Each module ``x`` has a companion ``x_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
