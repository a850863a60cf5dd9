"""Checks of metered network usage."""
