"""Batch jobs that write data: backup, object archive import, compaction and export."""
