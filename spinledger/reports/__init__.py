"""Business reports on cash flow, card settlements, stores and customers."""
