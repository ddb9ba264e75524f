"""Structured Streaming jobs.

Each job has a ``start_*`` function that takes streaming inputs and output
locations and returns the running ``StreamingQuery``, and a function of
``(spark, data_dir)`` that replays a folder of test tables through the same
job with ``availableNow`` and returns its final result. Progress lives in the
checkpoint folder, so a stopped job resumes where it stopped, without loss or
repeats; file sinks commit each micro-batch atomically through their log.
"""
