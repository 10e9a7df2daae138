"""Batch jobs that chain operators, write the results and report on each run."""
