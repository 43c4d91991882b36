"""Readers for captured tables, topic streams and landing folders."""
