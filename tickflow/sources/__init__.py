"""Readers and writers of the stored tables: landed tables, lake, tick store, logs."""
