"""Loan default modelling and lending decisions on Apache Spark."""

__version__ = "0.2.0"
