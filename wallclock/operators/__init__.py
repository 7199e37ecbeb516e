"""Profiler operators: pure DataFrame-to-DataFrame functions."""
