"""Jobs that expose intermediate pipeline results, for tracing an unexpected value to its source.

Each job runs the pipeline up to one step, for all carriers, and returns that step's inputs and
outputs. It calls the same operator as the full jobs, so the results match theirs.
"""
