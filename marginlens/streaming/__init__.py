"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because late-arriving orders must still be counted. Each job takes a folder for its
checkpoint and tables, and resumes from it after a restart without losing or duplicating rows.
"""
