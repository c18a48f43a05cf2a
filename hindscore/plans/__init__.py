"""Batch jobs that read inputs, apply operators, update stores and report their results."""
