"""Readers that parse the files and API pages of the five source feeds into rows."""
