"""Readers of department files: Parquet tables and raw file formats."""
