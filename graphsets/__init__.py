"""Maximal independent sets on Spark: computing, verifying and the data jobs around them."""
