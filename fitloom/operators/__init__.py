"""Dataset-agnostic operators that transform DataFrames or fit models to them."""
