"""Batch job entry points. Each takes storage locations, writes tables and is safe to rerun after an interruption."""
