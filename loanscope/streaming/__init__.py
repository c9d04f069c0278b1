"""Structured Streaming jobs.

Late rows are never dropped, so the jobs use no watermarks. Previously seen ids are kept in the
RocksDB state store, where each micro-batch accesses only its own keys. Append-only output goes to
Spark's file sink, and results that change go to tables that apply each micro-batch exactly once.

By default a job processes all available files and returns its stored result. With ``poll_seconds``
it runs continuously instead. When restarted with the same ``out_dir``, it resumes from its
checkpoint. Each job has a companion function that reads its result, which any session can call
while the job is running.
"""
