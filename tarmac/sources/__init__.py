"""Readers and writers: headed CSV by column name, Parquet, partitioned output."""
