"""Structured Streaming consumers of the packet topics and their sinks."""
