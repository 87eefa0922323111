"""The computations, as functions from DataFrame to DataFrame built from Spark expressions."""
