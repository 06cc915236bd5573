"""Structured Streaming jobs that consume the crawler's feeds.

By default a job processes all available files, stops, and returns its output table. Rerunning it
with the same ``out_dir`` resumes from the checkpoint. See `TriggerConfig` to keep a job running.
"""
