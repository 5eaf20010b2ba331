"""Paging rules with scripted answers, and the replay over recorded answers checked against a
plain-Python walk of the same table."""

from __future__ import annotations

import json

import duckdb
import pyarrow as pa

from tidemark.sources import paged_api
from tidemark.sources.paged_api import Answer, page_slice, records, replay_pages, run_manifest


def _page(n: int, total: int, start: int = 0) -> Answer:
    """A made-up API page for the test."""
    return Answer(200, json.dumps({"meta": {"total": total}, "results": [{"appl_id": start + i} for i in range(n)]}))


def _run(book: dict, calls: list | None = None):
    def transport(offset, attempt):
        if calls is not None:
            calls.append((offset, attempt))
        return book.get((offset, attempt))

    waits = []
    rows = list(page_slice(7, 2024, transport, sleep=waits.append, delay=1.0))
    recs = [r for r in rows if r["kind"] == "record"]
    outcome = [r for r in rows if r["kind"] == "outcome"]
    assert len(outcome) == 1
    return recs, outcome[0], waits


def test_two_full_pages_then_total_reached():
    recs, out, _ = _run({(0, 1): _page(500, 1000), (500, 1): _page(500, 1000, 500)})
    assert len(recs) == 1000 and out["pages_ok"] == 2 and not out["failed"] and not out["truncated"]
    assert [r["position"] for r in recs[:3]] == [0, 1, 2]


def test_rate_limit_then_success_waits_and_retries():
    calls = []
    recs, out, waits = _run({(0, 1): Answer(429, None, "slow down"), (0, 2): _page(3, 3)}, calls)
    assert calls == [(0, 1), (0, 2)] and len(recs) == 3 and waits == [2.0]


def test_three_server_errors_fail_the_slice():
    recs, out, _ = _run({(0, a): Answer(500, None, "boom") for a in (1, 2, 3)})
    assert out["failed"] and recs == []


def test_timeouts_retry_and_other_statuses_fail_at_once():
    calls = []
    _, out, _ = _run({(0, 1): Answer(None, None, "timeout"), (0, 2): Answer(404, None, "nope")}, calls)
    assert out["failed"] and calls == [(0, 1), (0, 2)]


def test_empty_page_stops():
    recs, out, _ = _run({(0, 1): _page(500, 5000), (500, 1): _page(0, 5000)})
    assert len(recs) == 500 and out["pages_ok"] == 2 and out["nonempty_pages"] == 1


def test_offset_cap_truncates():
    book = {(off, 1): _page(500, 20000, off) for off in range(0, 20000, 500)}
    calls = []
    recs, out, _ = _run(book, calls)
    assert len(recs) == 15000 and out["truncated"] and max(o for o, _ in calls) == 14500


def _slot(row: tuple) -> tuple:
    return row[:4]


def _walk_recorded(path: str) -> tuple[list, dict]:
    """Independent walk of recorded answers: page each slice until a stop rule."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT run_id, fiscal_year, page_offset, attempt, status_code, body FROM read_parquet('{path}')"
    ).fetchall()
    book, slices = {}, set()
    for run, year, off, att, status, body in rows:
        book[(run, year, off, att)] = (status, body)
        slices.add((run, year))
    out, manifest = [], {}
    for run, year in sorted(slices):
        m = manifest.setdefault(run, {"years": 0, "files": 0, "records": 0, "errors": 0, "truncated": 0})
        m["years"] += 1
        offset, got, files, failed = 0, [], 0, False
        while True:
            page = None
            for att in (1, 2, 3):
                status, body = book.get((run, year, offset, att), ("missing", None))
                if status == 200:
                    page = json.loads(body)
                    break
                if status != "missing" and (status is None or status == 429 or 500 <= status <= 599):
                    continue
                break
            if page is None:
                failed = True
                break
            results = page["results"]
            got += [(run, year, offset, i, r) for i, r in enumerate(results)]
            files += 1 if results else 0
            if not results or offset + len(results) >= page["meta"]["total"]:
                break
            if offset + 500 > 14999:
                m["truncated"] += int(page["meta"]["total"] > offset + len(results))
                break
            offset += 500
        out += got
        if failed:
            m["errors"] += 1
        else:
            m["files"] += files
            m["records"] += sum(1 for _ in got)
    return out, manifest


def test_replay_matches_an_independent_walk(spark, data_dir):
    path = str(data_dir / "sf0.001" / "api_pages.parquet")
    pages = replay_pages(spark.read.parquet(path)).persist()
    want, manifest = _walk_recorded(path)
    got = [(r.run_id, r.fiscal_year, r.page_offset, r.position, json.loads(r.record)) for r in records(pages).collect()]
    assert sorted(got, key=_slot) == sorted(want, key=_slot)
    runs = {r.run_id: r for r in run_manifest(pages).collect()}
    for run, m in manifest.items():
        r = runs[run]
        assert (r.years, r.files, r.records, r.errors, r.truncated) == (m["years"], m["files"], m["records"], m["errors"], m["truncated"])
        want_status = "success" if m["errors"] == 0 else ("partial_success" if m["files"] > 0 else "failed")
        assert r.status == want_status
    pages.unpersist()


def test_data_source_reader_splits_years_and_criteria_into_slices():
    from tidemark.sources.paged_api import PAGE_ROW_FIELDS, PagedApiReader

    reader = PagedApiReader({"url": "http://api.invalid/search", "years": "2023,2024",
                             "criteria": '[{"agencies": ["A"]}, {"agencies": ["B"]}]', "delay": "0"})
    parts = reader.partitions()
    assert sorted((p.fiscal_year, p.criteria) for p in parts) == [
        (2023, '{"agencies": ["A"]}'), (2023, '{"agencies": ["B"]}'),
        (2024, '{"agencies": ["A"]}'), (2024, '{"agencies": ["B"]}'),
    ]
    book = {(0, 1): _page(2, 2)}
    reader.transport_factory = lambda options, partition: (lambda off, att: book.get((off, att)))
    rows = list(reader.read(parts[0]))
    kinds = [r[PAGE_ROW_FIELDS.index("kind")] for r in rows]
    assert kinds == ["record", "record", "outcome"]


def test_http_request_payload_carries_year_criteria_and_fields():
    from tidemark.sources.paged_api import HttpTransport

    t = HttpTransport("http://api.invalid", 2024, {"agencies": ["A"]}, ["ApplId"])
    assert t.payload(500) == {"criteria": {"fiscal_years": [2024], "agencies": ["A"]}, "offset": 500,
                              "limit": 500, "include_fields": ["ApplId"]}
    assert "include_fields" not in HttpTransport("http://api.invalid", 2024, {}, None).payload(0)


def test_data_source_registers_with_its_schema(spark):
    from tidemark.sources.paged_api import PAGE_ROW_FIELDS, PagedApiDataSource

    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_grant_api").options(url="http://api.invalid/search", years="2024")
    assert reader.load().columns == PAGE_ROW_FIELDS


class FakeTime:
    """A clock that only moves when someone sleeps, or when an answer takes its time."""

    def __init__(self, now: float):
        self.now = now

    def clock(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        assert seconds > 0
        self.now += seconds


def test_no_two_requests_of_all_slices_are_closer_than_the_delay():
    from tidemark.sources.paged_api import PagedApiReader

    reader = PagedApiReader({"url": "http://api.invalid/search", "years": "2020,2021,2022,2023,2024", "delay": "1.5"})
    reader.clock = lambda: 1000.0
    sent = []
    for i, part in enumerate(reader.partitions()):
        time = FakeTime(1000.0 + (0, 0, 3.7, 0.1, 40)[i])  # tasks start when they get a core

        def answer(offset, attempt, time=time, i=i):
            sent.append(time.now)
            time.now += 0.3 * (i + 1)
            if attempt < 3 and offset == 500:
                return Answer((429, 503, None, 500, 429)[i], None, "made up for the test")
            return _page(500, 2000, offset)

        reader.transport_factory = lambda options, partition, answer=answer: answer
        reader.clock, reader.sleep = time.clock, time.sleep
        assert sum(row[0] == "record" for row in reader.read(part)) == 2000
    sent.sort()
    assert len(sent) == 5 * 6
    assert min(b - a for a, b in zip(sent, sent[1:])) > 1.5 - 1e-6


def test_the_last_page_before_the_cap_tells_whether_records_remain():
    asked = []

    def transport(offset, attempt):
        asked.append(offset)
        return _page(500, 20_000, offset)

    *_, outcome = page_slice(1, 2024, transport, landed={offset: 500 for offset in range(0, 15_000, 500)})
    assert asked == [14_500] and outcome["truncated"]


def test_searches_of_one_year_are_runs_of_their_own():
    from tidemark.sources.paged_api import PagedApiReader

    reader = PagedApiReader({"url": "http://api.invalid/search", "years": "2024", "run_id": "10",
                             "criteria": '[{"agencies": ["A"]}, {"agencies": ["B"]}]'})
    assert [(p.run_id, p.criteria) for p in reader.partitions()] == [(10, '{"agencies": ["A"]}'), (11, '{"agencies": ["B"]}')]


def test_a_page_is_returned_before_later_answers_are_read():
    read = []

    def answers():
        for offset in range(0, 3000, 500):
            read.append(offset)
            body = json.dumps({"meta": {"total": 3000}, "results": [{"appl_id": offset + i} for i in range(500)]})
            answer = {"run_id": 1, "fiscal_year": 2024, "page_offset": offset, "attempt": 1, "status_code": 200, "body": body, "error": None}
            yield pa.RecordBatch.from_pylist([answer])

    pages = paged_api._replay_slices(answers())
    assert next(pages).num_rows == 500 and read == [0, 500]
    assert sum(p.num_rows for p in pages) == 2501 and len(read) == 6
