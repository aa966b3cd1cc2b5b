"""Composed jobs: dataset builds, batch runs and reports."""
