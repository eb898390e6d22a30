"""Shared test utilities: synthetic input data and independent reference implementations for expected rows."""
