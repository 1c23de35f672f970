"""Operators that clean, compare and score large collections of text."""
