"""Readers for input tables, and writers for warehouse tables and intermediate results."""
