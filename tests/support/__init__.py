"""Shared test utilities: a chain table builder, a brute-force reference model of the jobs, and comparison helpers."""
