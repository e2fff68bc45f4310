"""Test data builders and single-node reference implementations for validating the jobs."""
