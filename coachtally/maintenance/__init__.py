"""Incremental table maintenance from a change feed, at a cost proportional to the edits."""
