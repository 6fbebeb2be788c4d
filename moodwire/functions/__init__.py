"""Pure row-level column expressions for both batch and streaming DataFrames."""
