"""Table and CSV readers and writers, and the storage locations jobs write to."""
