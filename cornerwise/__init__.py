"""Spark jobs that build matchup tables and a winner prediction model from crawled bout pages."""

__version__ = "0.1.0"
