"""Structured Streaming queries: live counts, archives and refreshed reports.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query restarts after the last record it processed and counts nothing twice.
"""
