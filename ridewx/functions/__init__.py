"""Column expressions: pure functions from Columns to Columns.

Every function here builds a Catalyst expression (no Python UDFs), so it runs
inside whole-stage codegen on batch and streaming input alike.
"""
