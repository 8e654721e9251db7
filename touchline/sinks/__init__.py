"""Writers for Parquet and CSV tables, named text files and HTML reports. All writes run on executors."""
