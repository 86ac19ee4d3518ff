"""Batch jobs that publish stored rows to a topic, or build and maintain a table."""
