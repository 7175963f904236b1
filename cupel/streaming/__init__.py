"""Structured Streaming jobs.

No job drops late data, and each resumes from its checkpoint without losing or duplicating
rows. Each job function starts its query and returns it. By default a query stops once it has
processed all available data; pass `every="1 minute"` to keep it running at that trigger interval.
"""
