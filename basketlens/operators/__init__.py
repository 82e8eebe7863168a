"""Relational and model operators: ``DataFrame -> DataFrame`` functions."""
