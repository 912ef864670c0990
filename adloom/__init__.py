"""Sponsored-product advertising analytics on Spark.

Reads campaign, keyword, search-term and product performance reports, cleans
and validates them, and turns them into keyword, bid, budget, negative-keyword
and product recommendations with projected impact, review tables and
bulk-upload files.  See ``adloom.jobs`` for the entry points.
"""
