"""Whole jobs: pipelines, keyed merges, consistency checks and jobs over a folder of tables."""
