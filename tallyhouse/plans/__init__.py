"""Batch jobs for loading, maintaining, validating and reporting on the warehouse."""
