"""Batch jobs. Each reads an input directory, updates an output directory and returns a report.

All jobs are safe to rerun against an existing output directory.
"""
