"""Spark jobs that turn house price, consumer price and interest rate feeds into a quarterly data mart."""

__version__ = "0.1.0"
