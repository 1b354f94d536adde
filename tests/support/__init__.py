"""Test utilities: assertion helpers, sample inputs and single-machine reference implementations of the jobs."""
