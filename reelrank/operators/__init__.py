"""Reusable DataFrame transformations that the jobs are built from.

Unless its docstring says otherwise, an operator uses every input row, including duplicates;
jobs apply ``ratings.filter_valid_ratings`` first.
"""
