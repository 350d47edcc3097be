"""Write, register, audit, merge and compact Parquet tables."""
