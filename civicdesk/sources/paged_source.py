"""A Spark data source that pages through the request API, one task per date slice.

The driver splits [start, end] into slices of ``slice_days`` days; each task
asks for its slice page by page, ordered by creation time and then key so
page edges neither repeat nor lose rows, moving the offset on by the page
size until a page comes back empty (a short page does not end the scan).
An HTTP error fails the task, and Spark's task retry asks again from
offset 0 of that slice only; fetches are read-only, so a retry is safe.

Each page becomes one Arrow record batch. Every value arrives as text, with the slice, offset and array position of
its record, which give the arrival order the loads need. The fetch is a
function ``fetch(slice_start, slice_end, offset, limit, options) -> list``;
the default one calls the HTTP API, and ``fetch`` may name another as
``module:function`` (it must be importable on the executors), or
:func:`source_with_fetch` binds a callable.

Usage::

    spark.dataSource.register(PagedRequestSource)
    df = (spark.read.format("paged_requests")
          .option("url", "https://.../resource.json")
          .option("start", "2024-01-01").option("end", "2024-03-31").load())
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from civicdesk.schema import REQUEST_COLUMNS

SOURCE_SCHEMA = (
    ", ".join(f"{c} string" for c in REQUEST_COLUMNS) + ", slice_start date, page_offset bigint, position int"
)


class SlicePartition(InputPartition):
    """A window to read: from its record number ``offset`` on, for at most ``pages`` pages."""

    def __init__(self, start: str, end: str, limit: int | None = None, offset: int = 0, pages: int | None = None):
        super().__init__((start, end, limit, offset, pages))
        self.start = start
        self.end = end
        self.limit = limit
        self.offset = offset
        self.pages = pages


def http_fetch(slice_start: str, slice_end: str, offset: int, limit: int, options: dict) -> list:
    """One page of the API: creation time in [slice_start, slice_end + 1 day)."""
    day_after = (dt.date.fromisoformat(slice_end) + dt.timedelta(days=1)).isoformat()
    params = {
        "$select": options.get("columns", ",".join(REQUEST_COLUMNS)),
        "$where": f"created_date >= '{slice_start}T00:00:00' AND created_date < '{day_after}T00:00:00'",
        "$order": "created_date, unique_key",
        "$limit": str(limit),
        "$offset": str(offset),
    }
    url = options["url"] + "?" + urllib.parse.urlencode(params)
    with urllib.request.urlopen(url, timeout=float(options.get("timeout", "60"))) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _resolve(name: str | None):
    if not name:
        return http_fetch
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def date_slices(start: str, end: str, days: int) -> list[tuple[str, str]]:
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while lo <= hi:
        top = min(lo + dt.timedelta(days=days - 1), hi)
        out.append((lo.isoformat(), top.isoformat()))
        lo = top + dt.timedelta(days=1)
    return out


def _is_on(options: dict, name: str) -> bool:
    return options.get(name, "false").lower() == "true"


def _text_column(page: list, name: str) -> pa.Array:
    values = [record.get(name) for record in page]
    try:
        return pa.array(values, pa.string())
    except (pa.ArrowTypeError, pa.ArrowInvalid):
        return pa.array([None if v is None else str(v) for v in values], pa.string())


def page_batch(page: list, slice_start: dt.date, slice_end: dt.date, offset: int, marked: bool) -> pa.RecordBatch:
    """One page as a record batch; ``marked`` puts a row for the request itself before its records."""
    page = [{}, *page] if marked else page
    columns = [_text_column(page, c) for c in REQUEST_COLUMNS]
    first = -1 if marked else 0
    columns += [pa.array([slice_start] * len(page), pa.date32()), pa.array([offset] * len(page), pa.int64()),
                pa.array(range(first, first + len(page)), pa.int32())]
    names = [*REQUEST_COLUMNS, "slice_start", "page_offset", "position"]
    if marked:
        columns, names = [*columns, pa.array([slice_end] * len(page), pa.date32())], [*names, "slice_end"]
    return pa.RecordBatch.from_arrays(columns, names)


class PagedRequestReader(DataSourceReader):
    def __init__(self, options: dict, fetch=None):
        self.options = dict(options)
        self.fetch = fetch

    def partitions(self):
        o = self.options
        if o.get("slices"):
            return [SlicePartition(*s) for s in json.loads(o["slices"])]
        return [SlicePartition(a, b) for a, b in date_slices(o["start"], o["end"], int(o.get("slice_days", "7")))]

    def read(self, partition: SlicePartition | None):
        if partition is None:
            return
        fetch = self.fetch or _resolve(self.options.get("fetch"))
        limit = partition.limit or int(self.options.get("page_limit", "50000"))
        pause = float(self.options.get("pause_seconds", "0"))
        marked = _is_on(self.options, "mark_requests")
        window = dt.date.fromisoformat(partition.start), dt.date.fromisoformat(partition.end)
        offset, last = partition.offset, partition.pages and partition.offset + partition.pages * limit
        while offset != last:
            page = fetch(partition.start, partition.end, offset, limit, self.options)
            if page or marked:
                yield page_batch(page, *window, offset, marked)
            if not page:
                return
            offset += limit
            if pause:
                time.sleep(pause)


def _day(text) -> dt.date | None:
    """The day that an ISO time or date starts with."""
    try:
        return dt.date.fromisoformat(str(text)[:10])
    except ValueError:
        return None


class FilteringReader(PagedRequestReader):
    """Asks only for the days that the query's conditions on ``created_date`` leave.

    Spark still checks every condition itself, as a day is wider than a time.
    """

    earliest, latest = dt.date.min, dt.date.max

    def pushFilters(self, filters):
        for f in filters:
            if getattr(f, "attribute", None) == ("created_date",):
                days = [_day(v) for v in (f.value if isinstance(f, In) else [getattr(f, "value", None)])]
                if days and None not in days:
                    if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo, In)):
                        self.earliest = max(self.earliest, min(days))
                    if isinstance(f, (LessThan, LessThanOrEqual, EqualTo, In)):
                        self.latest = min(self.latest, max(days))
            yield f

    def partitions(self):
        left = []
        for p in super().partitions():
            start, end = max(_day(p.start), self.earliest), min(_day(p.end), self.latest)
            if start <= end:
                left.append(SlicePartition(start.isoformat(), end.isoformat(), p.limit, p.offset, p.pages))
        return left


class PagedRequestSource(DataSource):
    """Options: url or fetch, start, end, slice_days (7), page_limit (50000),
    pause_seconds (0), timeout (60), columns; or slices, a JSON list of
    [start, end] dates, in place of start, end and slice_days. A slice may go
    on with its own page limit, the offset to begin at and the most pages to read.

    push_dates (false): conditions on created_date, which compare it with ISO
    text, narrow the windows that are requested. This needs
    spark.sql.python.filterPushdown.enabled.

    mark_requests (false): every request, the last and empty one too, gives a
    row of its own with position -1, and column slice_end is added (see
    :func:`request_log`)."""

    fetch = None

    @classmethod
    def name(cls) -> str:
        return "paged_requests"

    def schema(self) -> str:
        return SOURCE_SCHEMA + (", slice_end date" if _is_on(self.options, "mark_requests") else "")

    def reader(self, schema) -> PagedRequestReader:
        reads = FilteringReader if _is_on(self.options, "push_dates") else PagedRequestReader
        return reads(self.options, type(self).fetch)


def source_with_fetch(fetch) -> type[PagedRequestSource]:
    """A source class bound to a fetch callable instead of a ``module:function`` name.

    Spark ships the class and the callable to the executors by pickling, so
    the callable need not be importable there.
    """
    return type("BoundSource", (PagedRequestSource,), {"fetch": staticmethod(fetch)})


def request_log(rows: DataFrame) -> DataFrame:
    """``(slice_start, slice_end, page_offset, records)`` per request, from rows read with ``mark_requests``."""
    return rows.groupBy("slice_start", "slice_end", "page_offset").agg(F.count_if(F.col("position") >= 0).alias("records"))
