"""Pipelines and queries composed from the operators: bronze, silver, analytics, gold."""
