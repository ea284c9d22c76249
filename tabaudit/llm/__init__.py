"""Jobs that prepare text for training language models: filtering, deduplication, packaging and encoding."""
