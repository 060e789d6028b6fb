"""Structured Streaming jobs over interaction messages and recommendation requests.

Each job takes a streaming DataFrame and an output directory, which also holds its checkpoint.
It processes all available data and returns its output table; a rerun on the same directory resumes from the
checkpoint. If a trigger interval is passed as `every`, the job keeps running instead.
"""
