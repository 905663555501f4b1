"""Data quality reports that detect silent data loss, duplication and changes in the datamart."""
