"""Doorstep: Spark jobs for maintaining and analysing a table of real-estate listings."""

__version__ = "0.1.0"
