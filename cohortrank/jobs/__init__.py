"""Batch jobs that publish files or maintain tables."""
