"""civicdesk: Spark jobs for service-request data.

Reads request records from recorded paged-API responses and CSV extracts,
profiles and cleans them, sets bad records aside, loads the rest into a
Parquet request table without duplicate keys, and builds the reports that a
request dashboard shows (volume, top categories, category shares, exact
median response times and over-represented categories).

Every public function builds a lazy Spark plan; only sinks and loads write.
"""

from civicdesk.schema import REQUEST_COLUMNS, REQUEST_SCHEMA

__all__ = ["REQUEST_COLUMNS", "REQUEST_SCHEMA"]
