"""Lazy query plans for the recurring reports, which `coachtally.jobs` publishes."""
