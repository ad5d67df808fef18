"""Readers and writers for files, directories, databases and the catalog."""
