"""Structured Streaming jobs.

Batches can arrive weeks late and no row may be dropped, so no job uses a watermark. Each job persists its
results in tables that late data can update, and can be stopped and restarted at any point.
"""
