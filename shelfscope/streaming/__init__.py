"""Structured Streaming queries.

Each query resumes from its checkpoint folder without losing or duplicating input. None uses a
watermark, because the catalog must accept arbitrarily late data.
"""
