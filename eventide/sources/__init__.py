"""Readers for landed tables, the transaction topic and the declared table."""
