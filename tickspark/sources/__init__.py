"""Data sources and sinks: table definitions, stores, topics, recordings and webhooks."""
