"""Batch jobs that read inputs, apply operators and commit the result. All jobs are safe to rerun."""
