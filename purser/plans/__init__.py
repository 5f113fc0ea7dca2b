"""The batch jobs.

A job is a function of a session and a data folder that returns its result as a DataFrame. Jobs that
store something also take ``out_dir``; without it they write to scratch space, which lasts as long
as the application. ``sql/`` states in DuckDB's SQL what the jobs with exact results compute.
"""
