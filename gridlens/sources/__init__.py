"""Inputs and outputs: message parsing, JSON record files and table writes."""
