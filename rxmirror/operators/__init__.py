"""Reusable DataFrame transformations, parameterized by keys, versions and layouts."""
