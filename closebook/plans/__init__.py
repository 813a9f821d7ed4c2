"""Views, measures, report pages, checks and audits: queries that return a DataFrame without publishing output.

Each takes a SparkSession and a source, which is either the warehouse directory or a `Warehouse`.
"""
