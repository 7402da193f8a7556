"""Retail analytics on Spark: sales, customer and monthly reports, SQL functions for
application screens, restocking and order maintenance, price-feed merging and
auditing in batch and streaming form, and typed loading with key checks."""
