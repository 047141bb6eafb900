"""Composed jobs and named answers over a folder of tables."""
