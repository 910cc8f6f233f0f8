"""Readers and parsers that turn tables and sequencing file formats into DataFrames."""
