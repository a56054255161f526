"""Warehouse datasets: the source event extract and the datasets derived from it."""
