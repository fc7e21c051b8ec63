"""Streaming jobs that update tables incrementally as submissions arrive.

Submissions can arrive months late and must still be counted, so no job uses a watermark. Each job
converges to the same table regardless of arrival order, micro-batch boundaries and restarts.
"""
