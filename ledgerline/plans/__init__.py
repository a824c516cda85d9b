"""Whole jobs built from the functions and operators."""
