"""Test helpers: row utilities, synthetic data, and pure-Python reference implementations of the jobs."""
