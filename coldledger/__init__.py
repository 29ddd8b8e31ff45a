"""Spark pipelines that build a labelled market history from compressor import declarations."""

__version__ = "0.1.0"
