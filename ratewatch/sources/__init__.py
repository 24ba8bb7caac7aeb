"""Reading the input tables and the event log, and the Parquet result stores."""
