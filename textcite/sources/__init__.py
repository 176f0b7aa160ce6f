"""Inputs and outputs: line tables, text folders and key/value text files."""
