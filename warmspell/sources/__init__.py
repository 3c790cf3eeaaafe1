"""Inputs and outputs: declared input schemas, readers and the table store."""
