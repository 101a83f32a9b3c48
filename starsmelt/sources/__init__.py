"""Read source extracts and tables, and write warehouse tables."""
