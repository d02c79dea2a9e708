"""End-to-end jobs over stored tables and files: weighting, summarizing, ingesting, merging."""
