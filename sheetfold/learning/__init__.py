"""Models trained on the data itself or on labels from clerical review."""
