"""Readers and writers: input tables, JSON bodies, matrices, job output and scratch tables."""
