"""Batch jobs with input and output paths. Each is safe to rerun after a failure or on new input."""
