"""Scheduled jobs. Each takes a workspace and is safe to rerun after an interruption at any point."""
