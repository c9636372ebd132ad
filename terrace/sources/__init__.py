"""Readers and writers for files, databases, published lake tables and temporary storage."""
