"""Structured Streaming jobs over a point feed with at-least-once delivery.

Each function takes a streaming DataFrame and a folder for its checkpoint and tables, and returns a
`StreamJob`. A job recreated with the same folder resumes from its checkpoint.
"""
