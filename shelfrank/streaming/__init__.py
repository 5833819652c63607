"""Structured Streaming jobs.

Events can arrive weeks late and must still be counted, so no job sets a watermark. Each job writes to a
``Table`` and commits the micro-batch ID atomically with the data. Replaying a batch after a restart is
therefore a no-op, and results are independent of arrival order and batch size.
"""
