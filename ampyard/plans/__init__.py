"""Batch jobs. Each takes ``(spark, data_dir)``, reads the tables it needs and returns its result.

Jobs that write also take an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``.
Existing tables are never overwritten. Where a job can be expressed in SQL, ``sql/<job>.sql`` contains a
DuckDB reference query that the tests compare the job's result against.
"""
