"""Tests that bound the disk usage and compute cost of jobs, using synthetic data."""
