"""Trends, customer journeys and credit analyses over the same tables as the reports."""
