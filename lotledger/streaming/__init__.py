"""Structured Streaming jobs for deliveries and corrections.

Each job stores its checkpoint and output tables in one directory, and resumes from there on
restart. Results do not depend on how the input is split into micro-batches.
"""
