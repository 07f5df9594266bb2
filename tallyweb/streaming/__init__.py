"""Structured Streaming forms of the jobs: deduplicated intake, running counts, upserts."""
