"""Row-level column expressions for reviews."""
