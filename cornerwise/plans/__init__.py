"""End-to-end batch jobs. Each takes input DataFrames and writes its outputs to a given folder."""
