"""Batch and streaming pipelines that turn raw click logs and item catalogues into clean tables."""

__version__ = "0.1.0"
