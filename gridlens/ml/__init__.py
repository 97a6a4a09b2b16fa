"""Forecast features, training sets and models (spark.ml)."""
