"""Batch jobs that read sources, apply operators, and write or return the results."""
