"""The paged grant search API as a Spark source.

A *slice* is one extract request stream: one run and fiscal year (with its extra criteria
and field list). A slice is paged at offsets 0, 500, 1000, ...; each page tries up to three
attempts: 200 succeeds, 429 / 5xx / a timeout (no status) retry after a back-off, any other
status or a missing answer fails the slice. Paging stops after an empty page, when the
reported total is reached, or at the API's offset cap (truncated when records remain).

``page_slice`` is that state machine over an injectable ``transport`` and ``sleep``. It runs
inside Spark tasks: one task per slice, either in ``PagedApiDataSource`` (live HTTP) or in
``replay_pages`` (recorded answers, dealt out by slice). Slices are
independent, so they page in parallel; pages of one slice are sequential by nature.
Output rows are of two kinds: ``record`` rows (one per result) and one ``outcome`` row per
slice.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 500
# Highest offset the API accepts; a page starting past OFFSET_CAP - PAGE_SIZE + 1 is never asked.
OFFSET_CAP = 14_999
MAX_ATTEMPTS = 3

PAGE_ROW_SCHEMA = (
    "kind string, run_id bigint, fiscal_year int, page_offset int, position int, record string, "
    "pages_ok int, results_ok bigint, nonempty_pages int, failed boolean, truncated boolean, error string"
)
PAGE_ROW_FIELDS = [f.strip().split(" ")[0] for f in PAGE_ROW_SCHEMA.split(",")]
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
PAGE_ROW_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (f.split() for f in PAGE_ROW_SCHEMA.split(","))])


@dataclass(frozen=True)
class Answer:
    status: int | None
    body: str | None
    error: str | None = None


def retryable(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def backoff_seconds(attempt: int, status: int | None, delay: float) -> float:
    """Wait before the next attempt: rate-limit answers wait 2n x delay, others 2n seconds."""
    return 2 * attempt * delay if status == 429 else 2 * attempt


def _row(kind: str, run_id, year, **values) -> dict:
    row = dict.fromkeys(PAGE_ROW_FIELDS)
    row.update(kind=kind, run_id=run_id, fiscal_year=year, **values)
    return row


class RequestTurns:
    """The moments at which one slice may send a request: ``first``, then every ``interval`` seconds.

    Slices whose first moments differ by ``delay``, with an interval of ``delay`` times their
    number, never send two requests within ``delay``, whenever their tasks start, and however
    often they retry. The clocks of the executors must agree.
    """

    def __init__(self, first: float, interval: float, clock: Callable[[], float] = time.time, sleep: Callable[[float], None] = time.sleep):
        self.first, self.interval, self.clock, self.sleep = first, interval, clock, sleep
        self.turn = 0

    def wait(self) -> None:
        if not self.interval:
            return
        self.turn = max(self.turn, math.ceil((self.clock() - self.first) / self.interval))
        moment = self.first + self.turn * self.interval
        self.turn += 1
        while (left := moment - self.clock()) > 0:
            self.sleep(left)


def page_slice(
    run_id: int,
    fiscal_year: int,
    transport: Callable[[int, int], Answer | None],
    sleep: Callable[[float], None] = time.sleep,
    delay: float = 0.0,
    landed: Mapping[int, int] | None = None,
) -> Iterator[dict]:
    """Page one slice. ``transport(offset, attempt)`` returns the answer or None when there is
    none; it also keeps requests apart. Yields record rows as pages arrive, then one outcome row.

    ``landed`` has the offsets of pages that are landed already, with their number of records.
    They are not requested again, except for the last page before the offset cap: only its
    answer tells whether records remain.
    """
    offset, pages_ok, results_ok, nonempty, truncated = 0, 0, 0, 0, False
    while True:
        size = (landed or {}).get(offset)
        if size is not None and size < PAGE_SIZE:
            break
        if size is not None and offset + PAGE_SIZE <= OFFSET_CAP:
            offset += PAGE_SIZE
            continue
        answer, failure = None, None
        for attempt in range(1, MAX_ATTEMPTS + 1):
            got = transport(offset, attempt)
            if got is None:
                failure = f"no answer for offset {offset} attempt {attempt}"
                break
            if got.status == 200:
                answer = got
                break
            if not retryable(got.status) or attempt == MAX_ATTEMPTS:
                failure = f"offset {offset}: status {got.status} {got.error or ''}".strip()
                break
            sleep(backoff_seconds(attempt, got.status, delay))
        if answer is not None:
            try:
                page = json.loads(answer.body)
                results, total = page["results"], int(page["meta"]["total"])
            except (TypeError, ValueError, KeyError) as exc:
                failure = f"offset {offset}: unreadable page ({exc})"
        if failure is not None:
            yield _row("outcome", run_id, fiscal_year, pages_ok=pages_ok, results_ok=results_ok,
                       nonempty_pages=nonempty, failed=True, truncated=False, error=failure)
            return
        for position, result in enumerate(results):
            yield _row("record", run_id, fiscal_year, page_offset=offset, position=position,
                       record=json.dumps(result, ensure_ascii=False, separators=(",", ":")))
        pages_ok += 1
        results_ok += len(results)
        nonempty += 1 if results else 0
        if not results or offset + len(results) >= total:
            break
        if offset + PAGE_SIZE > OFFSET_CAP:
            truncated = total > offset + len(results)
            break
        offset += PAGE_SIZE
    yield _row("outcome", run_id, fiscal_year, pages_ok=pages_ok, results_ok=results_ok,
               nonempty_pages=nonempty, failed=False, truncated=truncated, error=None)


def _recorded(answers: Iterator[dict]) -> Callable[[int, int], Answer | None]:
    """A transport over the recorded answers of one slice, sorted by offset and attempt.

    A slice is paged in that order too, so only one answer is held at a time."""
    ahead = next(answers, None)

    def transport(offset: int, attempt: int) -> Answer | None:
        nonlocal ahead
        found = None
        while ahead is not None and (at := (ahead["page_offset"], ahead["attempt"])) <= (offset, attempt):
            found = ahead if at == (offset, attempt) else None
            ahead = next(answers, None)
        return found and Answer(found["status_code"], found["body"], found["error"])

    return transport


def _replay_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: page slices against their recorded answers, a page at a time."""
    answers = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for (run_id, year), own in groupby(answers, key=lambda a: (a["run_id"], a["fiscal_year"])):
        rows = page_slice(run_id, year, _recorded(own), sleep=lambda s: None)
        while some := list(islice(rows, PAGE_SIZE)):
            yield pa.RecordBatch.from_pylist(some, PAGE_ROW_ARROW)
        for _ in own:  # answers behind the last page that was asked for
            pass


def replay_pages(api_pages: DataFrame) -> DataFrame:
    """Page every slice of a table of recorded API answers (one row per request attempt).

    The answers of a slice go to one task in the order in which they are asked for. The task
    holds a page at a time, so its memory depends neither on the slices nor on their length."""
    from tidemark.session import ship_package

    ship_package(api_pages.sparkSession)
    cols = ["run_id", "fiscal_year", "page_offset", "attempt", "status_code", "body", "error"]
    slices = api_pages.select(*cols).repartition("run_id", "fiscal_year").sortWithinPartitions(*cols[:4])
    return slices.mapInArrow(_replay_slices, PAGE_ROW_SCHEMA)


def records(pages: DataFrame) -> DataFrame:
    """Record rows of ``replay_pages`` / the data source: run, year, page offset, position, record."""
    return pages.filter(F.col("kind") == "record").select("run_id", "fiscal_year", "page_offset", "position", "record")


def slice_outcomes(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("kind") == "outcome").select(
        "run_id", "fiscal_year", "pages_ok", "results_ok", "nonempty_pages", "failed", "truncated", "error"
    )


def run_manifest(pages: DataFrame) -> DataFrame:
    """One row per run: slices, files and records landed by slices that did not fail, failed
    slices, truncated slices and an overall status."""
    out = slice_outcomes(pages)
    ok = ~F.col("failed")
    summary = out.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.coalesce(F.sum(F.when(ok, F.col("nonempty_pages"))), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum(F.when(ok, F.col("results_ok"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(F.col("failed")).cast("int").alias("errors"),
        F.count_if(F.col("truncated")).cast("int").alias("truncated"),
    )
    status = (
        F.when(F.col("errors") == 0, F.lit("success"))
        .when(F.col("files") > 0, F.lit("partial_success"))
        .otherwise(F.lit("failed"))
    )
    return summary.withColumn("status", status)


# --------------------------------------------------------------------- live HTTP source


class HttpTransport:
    """POSTs search requests to the API; one instance per slice and task."""

    def __init__(self, url: str, fiscal_year: int, criteria: dict, include_fields: list | None, timeout: float = 60.0):
        self.url, self.fiscal_year, self.criteria = url, fiscal_year, criteria
        self.include_fields, self.timeout = include_fields, timeout

    def payload(self, offset: int) -> dict:
        body = {"criteria": {"fiscal_years": [self.fiscal_year], **self.criteria}, "offset": offset, "limit": PAGE_SIZE}
        if self.include_fields:
            body["include_fields"] = self.include_fields
        return body

    def __call__(self, offset: int, attempt: int) -> Answer:
        import urllib.error
        import urllib.request

        data = json.dumps(self.payload(offset)).encode("utf-8")
        request = urllib.request.Request(self.url, data=data, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return Answer(response.status, response.read().decode("utf-8"))
        except urllib.error.HTTPError as exc:
            return Answer(exc.code, None, str(exc))
        except (TimeoutError, urllib.error.URLError, OSError) as exc:
            return Answer(None, None, str(exc))


@dataclass(frozen=True)
class SlicePartition(InputPartition):
    run_id: int
    fiscal_year: int
    criteria: str
    include_fields: str | None
    first_request: float = 0.0


def http_transport(options: dict, partition: "SlicePartition") -> Callable[[int, int], Answer | None]:
    fields = json.loads(partition.include_fields) if partition.include_fields else None
    return HttpTransport(options["url"], partition.fiscal_year, json.loads(partition.criteria), fields)


class PagedApiReader(DataSourceReader):
    # Builds the transport of one slice; replaceable, e.g. with recorded answers, as is the clock.
    transport_factory = staticmethod(http_transport)
    clock = staticmethod(time.time)
    sleep = staticmethod(time.sleep)

    def __init__(self, options: dict):
        self.options = options
        self.delay = float(options.get("delay", "1.0"))
        self.landed: dict[tuple[int, int], dict[int, int]] = {}
        for run_id, year, offset, size in json.loads(options.get("landed", "[]")):
            self.landed.setdefault((run_id, year), {})[offset] = size
        if "slices" in options:
            self.slices = [
                SlicePartition(s["run_id"], s["fiscal_year"], json.dumps(s["criteria"]), options.get("include_fields"))
                for s in json.loads(options["slices"])
            ]
            return
        years = [int(y) for y in options["years"].split(",")]
        criteria = options.get("criteria", "[{}]")
        slices = json.loads(criteria) if criteria.strip().startswith("[") else [json.loads(criteria)]
        run_id = int(options.get("run_id", "0"))
        self.slices = [
            SlicePartition(run_id + i, y, json.dumps(c), options.get("include_fields"))
            for y in years
            for i, c in enumerate(slices)
        ]

    def partitions(self):
        start = self.clock()
        return [replace(part, first_request=start + i * self.delay) for i, part in enumerate(self.slices)]

    def read(self, partition: SlicePartition):
        turns = RequestTurns(partition.first_request, self.delay * len(self.slices), self.clock, self.sleep)
        ask = self.transport_factory(self.options, partition)

        def transport(offset: int, attempt: int) -> Answer | None:
            turns.wait()
            return ask(offset, attempt)

        landed = self.landed.get((partition.run_id, partition.fiscal_year))
        for row in page_slice(partition.run_id, partition.fiscal_year, transport, self.sleep, self.delay, landed):
            yield tuple(row[f] for f in PAGE_ROW_FIELDS)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_grant_api")`` with these options:

    * ``url`` and ``years`` (comma list).
    * ``criteria``: a JSON object, or a JSON list of objects to split a year into finer slices.
      Each object of a list is a run of its own, numbered from ``run_id``, so its pages have
      their own landing files.
    * ``slices`` in place of ``years``, ``criteria`` and ``run_id``: a JSON list of objects with
      run_id, fiscal_year and criteria.
    * ``include_fields``: a JSON list.
    * ``delay``: least seconds between two requests of the whole source, 1 if not given.
    * ``landed``: pages not to request again, from ``sources.landing.landed_pages``. The rows
      then only have the missing pages.

    Rows have ``PAGE_ROW_SCHEMA``; pass them to ``records`` and ``run_manifest``. Stage the
    result once: reading it again requests the pages again."""

    @classmethod
    def name(cls) -> str:
        return "paged_grant_api"

    def schema(self) -> str:
        return PAGE_ROW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)
