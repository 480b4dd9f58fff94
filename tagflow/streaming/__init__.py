"""Structured Streaming jobs: the same transformations as the batch jobs, fed by file streams.

Each job has a `build_*` function that turns a DataFrame (static or streaming) into its result,
a `start_*` function that runs it as a restartable query with a checkpoint, and a job function
of (spark, root) that returns the result over the whole table read in one batch.
"""
