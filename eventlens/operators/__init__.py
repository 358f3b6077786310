"""Reusable DataFrame -> DataFrame operators (and aggregate Column builders)."""
