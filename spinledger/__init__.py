"""Listening history on Spark: extract, load, model, publish and analyse the plays of many listeners."""

__version__ = "0.1.0"
