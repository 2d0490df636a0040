"""Batch jobs that read input folders, apply the operators and publish the results."""
