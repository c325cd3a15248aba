"""Structured Streaming jobs.

Each function starts and returns a query. With ``every=None`` the query processes the available data and stops, which
suits scheduled runs; with a trigger interval such as '2 minutes' it keeps running. Both modes resume from
``checkpoint``. No job sets a watermark, because late data must never be dropped.
"""
