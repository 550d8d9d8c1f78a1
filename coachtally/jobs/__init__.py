"""Batch jobs that publish reports and ingest delivered files.

Each job takes a session, a source, an output directory and settings. It writes only to its own
named subdirectories and overwrites them on rerun. Without an output directory, it performs a trial
run in the session's scratch directory. Each job returns its main table as written.
"""
