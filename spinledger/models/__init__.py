"""Models for the silver and gold tables and their intermediate views.

A model is a function that takes DataFrames and returns a DataFrame. ``Tables`` resolves its inputs
by parameter name, so each parameter must be named after the table it reads.
"""
