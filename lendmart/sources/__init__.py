"""Readers for source feeds, and readers and writers for stored tables."""
