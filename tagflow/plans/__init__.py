"""Pipelines and jobs. Pipelines take DataFrames and return named DataFrames; jobs read the
tables from a folder, run a pipeline and return its main result. Writing is a separate step."""
