"""Ingestion of branch office CSV exports, whose headers vary between files."""
