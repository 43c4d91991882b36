"""Structured Streaming jobs: the topic-feed and landing-folder pipelines."""
