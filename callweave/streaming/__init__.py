"""Structured Streaming versions of the manifest, counts and rebuild."""
