"""Reading inputs: parquet tables and raw delimited station files; writing forecasts."""
