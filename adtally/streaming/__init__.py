"""Structured Streaming jobs.

Every ``run_*`` function takes a stream and an ``output`` directory, blocks until the run defined by
its ``Run`` ends, and returns the results written so far. The directory holds the job's tables
and checkpoint, so calling again with the same directory resumes the job. Each job has a companion
function that takes ``(spark, data_dir)`` and replays stored data through it.
"""
