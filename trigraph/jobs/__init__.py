"""End-to-end batch jobs that validate input, run operators and write the results."""
