"""Test data and single-machine reference implementations of the jobs."""
