"""Structured Streaming jobs.

Each job reads an input table as a Parquet file stream and stores its tables and checkpoint in
``out_dir``. Rerunning with the same directory resumes from the checkpoint. By default, a job
processes all available data and returns its stored result; see ``TriggerConfig`` to keep it
running. No job sets a watermark, because late rows must never be dropped.
"""
