"""Reports: DataFrame transformations that each answer one question about the data."""
