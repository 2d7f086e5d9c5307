"""Stored SQL support: individual scripts, configured step lists and the warehouse dialect."""
