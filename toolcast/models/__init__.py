"""Spark MLlib models for device upgrade propensity, purchase timing and device choice."""
