"""Readers and writers: Parquet inputs, CSV batches, versioned tables and JDBC."""
