"""Input sources: warehouse tables, delivered CSV files and nightly extracts."""
