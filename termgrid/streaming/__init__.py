"""Structured Streaming jobs.

Every job takes ``(spark, data_dir, out_dir, interval)``. Without an interval, it processes all
available data, stops and returns its result. When restarted with the same ``out_dir``, it resumes
from its checkpoint.
"""
