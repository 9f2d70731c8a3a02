"""Keyword jobs and reports on stored support chats."""
