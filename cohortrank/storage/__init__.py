"""Output storage: the shared work directory, report files, catalog tables and versioned tables."""
