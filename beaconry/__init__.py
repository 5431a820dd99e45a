"""Spark jobs that monitor a radio network of aircraft (senders) and ground stations (receivers)."""

__version__ = "0.1.0"
