"""Data quality reports on what the permissive loads silently drop, pad or coerce."""
