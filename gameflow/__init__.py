"""Spark jobs that validate a game's requests, publish its events and analyse them."""

__version__ = "0.1.0"
