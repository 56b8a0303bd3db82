"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder and keys every micro-batch's output by batch number.
A batch replayed after a restart overwrites or skips its own output, which gives exactly-once results.
Results do not depend on batch boundaries or row arrival order.
"""
