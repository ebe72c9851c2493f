"""Restartable batch jobs that write to the store."""
