"""Lazy DataFrame operators of the retail jobs."""
