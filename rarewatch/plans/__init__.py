"""Whole jobs. Each takes a session and a data folder (or explicit paths) and returns a DataFrame."""
