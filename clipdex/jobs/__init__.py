"""Batch jobs that build an index or update a stored one."""
