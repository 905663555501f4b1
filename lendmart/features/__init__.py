"""Additional label definitions and feature tables derived from the core datamart tables."""
