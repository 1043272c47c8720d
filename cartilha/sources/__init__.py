"""Table I/O: folder and catalog stores, deliveries, upserts and scratch storage."""
