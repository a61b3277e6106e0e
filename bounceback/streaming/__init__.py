"""Structured Streaming jobs that incrementally update tables as records arrive.

Hospital records can arrive more than a year late and must still be included, so no job uses a
watermark. Each job stores its checkpoint alongside its tables and writes batches idempotently, so
it can be stopped at any point and restarted with the same output directory. By default, a job
processes all available data and returns its output table. If ``every`` is set to a trigger
interval, it runs until stopped.
"""
