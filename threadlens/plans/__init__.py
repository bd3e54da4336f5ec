"""Batch jobs that combine operators and write datasets and reports."""
