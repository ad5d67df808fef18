"""A Spark data lake for an online marketplace: ingest, clean, audit, analyse and publish."""

__version__ = "0.1.0"
