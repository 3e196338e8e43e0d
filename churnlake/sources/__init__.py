"""Readers and writers: delimited files, catalog tables, versioned folders and document stores."""
