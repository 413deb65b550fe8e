"""Punctuality reports over the history of flight legs."""
