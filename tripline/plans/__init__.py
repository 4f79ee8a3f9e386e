"""Batch jobs, organised by domain.

Each job takes a SparkSession and a data directory and returns its main result. Jobs that also
write tables accept an `output_dir`, which defaults to a new subdirectory of the shared directory.
"""
