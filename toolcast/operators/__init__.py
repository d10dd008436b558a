"""Reusable DataFrame operators that preserve parallelism when keys are skewed."""
