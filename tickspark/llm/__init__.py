"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding and sharding."""
