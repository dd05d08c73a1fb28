"""Composed jobs: bronze sync, silver fact, full refreshes and their reports."""
