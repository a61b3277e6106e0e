"""Batch jobs that combine operators and models and exchange results through files."""
