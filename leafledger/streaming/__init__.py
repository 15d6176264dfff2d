"""Streaming jobs that update warehouse tables incrementally.

Rows can arrive weeks late and must never be dropped, so no job uses a watermark. Every job
produces the same tables regardless of input order or micro-batch boundaries.
"""
