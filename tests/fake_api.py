"""A file-backed stand-in for the request API, for the paged source tests.

The records are made up by the tests. Every call is logged to a file so a
test can count fetches.
"""

import json


def fetch(slice_start, slice_end, offset, limit, options):
    with open(options["records_file"]) as fh:
        records = json.load(fh)
    lo, hi = slice_start, slice_end + "T99"
    inside = sorted((r for r in records if lo <= r["created_date"] < hi), key=lambda r: (r["created_date"], r["unique_key"]))
    with open(options["log_file"], "a") as fh:
        fh.write(f"{slice_start} {offset}\n")
    return inside[offset:offset + limit]
