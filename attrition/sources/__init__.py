"""Readers for the customer, scoring and model tables, and the writers."""
