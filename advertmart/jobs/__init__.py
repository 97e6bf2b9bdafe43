"""Batch jobs that modify stored data: loads, repairs and the pipeline from pages to views."""
