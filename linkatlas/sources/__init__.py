"""Readers and writers for archives, lookup files, the ledger, Parquet tables and relational databases."""
