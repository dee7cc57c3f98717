"""Runnable queries: each takes a session and the folder holding the tables.

Every function here reads the tables it needs with their declared schemas and
returns a lazy DataFrame (jobs that must write tables do so first and return
a DataFrame over what they wrote).
"""
