"""The datamart: its bronze, silver and gold layers and the jobs that build and correct them."""
