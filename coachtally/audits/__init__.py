"""Audits that validate the reports' assumptions and measure the impact of violations."""
