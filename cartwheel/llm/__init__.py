"""Training-corpus operators: scoring, language, dedup, search, mixing, encoding and shard output."""
