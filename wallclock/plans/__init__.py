"""Profiles (wired operator plans) and the batch jobs that write tables."""
