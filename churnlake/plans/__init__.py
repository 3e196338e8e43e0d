"""Batch jobs that build each layer of the lake and export its feature table."""
