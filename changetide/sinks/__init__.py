"""Writers for topics, archives, the console, Parquet tables and databases."""
