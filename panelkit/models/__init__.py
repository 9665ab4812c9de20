"""Distributed regression, resampling and random forests."""
