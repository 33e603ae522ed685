"""Readers for warehouse tables and staged files."""
