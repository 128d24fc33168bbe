"""Structured Streaming jobs that monitor a directory for new trip files.

None of them sets a watermark on pickup time. Trips can arrive months late, and faulty clocks put
some timestamps years in the future, so a watermark would silently drop valid rows.
"""
