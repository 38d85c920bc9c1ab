"""Readers: topics, text objects, object listings and the volume sheet."""
