"""Structured Streaming jobs. Each stores its tables and checkpoint under one target directory.

With ``poll_seconds``, a job runs until it is stopped. Without it, the job processes all available data and
returns its table; the next call with the same target resumes from the checkpoint.
"""
