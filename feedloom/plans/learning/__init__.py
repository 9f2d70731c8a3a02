"""Models that identify intent and recurring issues in support chats."""
