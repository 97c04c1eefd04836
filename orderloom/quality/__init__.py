"""Data quality checks for raw batches, and audits of rows that loads and reports silently drop or double-count."""
