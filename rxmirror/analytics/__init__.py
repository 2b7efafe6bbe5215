"""Audits, reports and models over the tables, implemented as DataFrame transformations."""
