"""Whole jobs: pipelines wired from operators, and entry points that read a data folder."""
