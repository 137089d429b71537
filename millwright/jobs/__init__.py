"""Restartable batch jobs that read from folders and publish their results to a store."""
