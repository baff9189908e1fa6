"""Reusable DataFrame operators over landed responses and stored rows."""
