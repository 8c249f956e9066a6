"""A PySpark retail banking lakehouse that builds history, marts and reports from CDC events."""

__version__ = "0.1.0"
