"""Readers and writers: the landing tables, CSV landing folders and the versioned lake."""
