"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

No job sets a watermark, because late-arriving rows must never be dropped.
"""
