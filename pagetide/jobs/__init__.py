"""Batch jobs that read an input location and publish to an output folder."""
