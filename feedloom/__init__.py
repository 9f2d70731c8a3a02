"""Spark jobs that curate delimited insurance feeds and extract keywords from support chats."""

__version__ = "0.1.0"
