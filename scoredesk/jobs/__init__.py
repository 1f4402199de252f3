"""Job entry points. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`scoredesk.sources.schemas`. Jobs that write output
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming
jobs process all available input and return the result. A rerun with the same ``output_dir``
processes only new input. ``retention``, such as ``"7 days"``, bounds the streaming state; see
:class:`scoredesk.streaming.runner.StreamJob`.

Jobs that take ``hold_seconds`` make final decisions based on log timestamps. By default, the logs
are assumed to be complete and their files may be in any order. For logs that are still growing, or
to emit decisions while reading a backlog, set it to the maximum number of seconds by which files
can be out of order. It acts as a watermark delay: rows in that trailing interval are buffered.
With a ``trigger_interval``, these jobs run until stopped. Jobs that consume a single log need no
explicit delay for a backlog, because they infer it from the files.
"""
