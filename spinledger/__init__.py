"""A Spark data warehouse for the accounting and operations of self-service laundries.

Point-of-sale records, bank statements, card settlements and card bills are ingested once into a raw
layer, typed in a silver layer, and joined with categorization rules into a gold star schema.
"""

__version__ = "0.1.0"
