"""Structured Streaming jobs that consume the message logs from files or Kafka.

Every job takes ``(spark, data_dir, output=None, checkpoint=None, options=DEFAULT_STREAM_OPTIONS)`` and returns
its main result. State is kept in Spark's state store. The tables under ``output`` serve only as sinks; read
them with ``runner.read_output``. When restarted with the same ``output`` and ``checkpoint``, a job resumes
where it stopped. Results are independent of batch sizes, restarts and duplicate deliveries.

The jobs are defined in ``controller``, ``stations``, ``monitor`` and ``cars``, and their larger streams in
``live_*``. They share ``runner`` (queries and clock), ``ordered`` (order-dependent stateful processing)
and ``sinks`` (idempotent writes).
"""
