"""Stored tables: guarded overwrite, versioned tables, clustered copies,
search-document export and the wide-column cell store."""
