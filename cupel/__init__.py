"""Cupel transforms raw customer reviews (bronze) into clean tables with change history (silver)."""

__version__ = "0.1.0"
