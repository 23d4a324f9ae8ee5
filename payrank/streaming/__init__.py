"""Structured Streaming jobs.

Each comes in two forms: a function that takes any streaming DataFrame and returns a writer for the
caller to start with any trigger, and an end-to-end job that processes the files available in a
data folder and returns the resulting table. When rerun with the same output folder, a job resumes
from its checkpoint. No job uses a watermark, because late-arriving rows must never be dropped.
"""
