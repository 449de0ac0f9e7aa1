"""Batch jobs that compose sources and operators and write their output to the given paths."""
