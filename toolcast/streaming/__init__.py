"""Structured Streaming jobs that incrementally update tables as files arrive.

Each entry point processes all available input and returns the resulting table. Rerunning it with
the same warehouse resumes from its checkpoint. No job uses a watermark, because rows can arrive
months late and must still be included. State is therefore retained indefinitely, at one small
row per key.
"""
