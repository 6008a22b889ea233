"""Readers and writers of the post tables."""
