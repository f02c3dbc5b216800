"""Exact, skew-resistant DataFrame operations for cases where a naive plan sends a hot key to a single task.

One promoted ad, ambiguous address or long crawl can account for a third of a table. These modules are
independent of the listings domain; they join, sort, rank and search skewed data in evenly sized tasks.
"""
