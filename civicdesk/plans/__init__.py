"""Jobs that write: the request table, loads, extracts and layouts."""
