"""Catalog queries, implemented as DataFrame transformations.

``raw`` refers to catalog rows as loaded, including duplicate ids and nulls. ``items`` refers to the
output of ``cleaning.clean_catalog``: one complete row ``(id, brand, colors, date_added)`` per id.
Strings are compared exactly, unless a function documents otherwise.
"""
