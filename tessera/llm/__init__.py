"""Jobs that prepare text and vectors for model training: scoring, deduplication, mixing, encoding."""
