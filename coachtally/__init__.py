"""Reporting and analytics for a financial-coaching programme, on Apache Spark."""

from coachtally.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
