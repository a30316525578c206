"""Live fetch of the catalogue feed.

Every answer is one row, shaped like a fetch log (run, page, time, HTTP status,
body), so the Bronze steps treat live and logged pages alike; a run with any
failed page is voided downstream.  There are three ways to ask, each with one
request per page, spread over executors:

- ``fetch_pages(requests)`` asks for the addresses that a table lists;
- ``spark.read.format("catalog_pages")`` asks for pages 1 to N of listed runs, now;
- ``spark.readStream.format("catalog_pages")`` makes a run whenever one is due.

Options of the last two: ``url`` (template with ``{page}``, and ``{run}`` for the
run id), ``pages`` (default 5), ``language`` (default en-US, added as a query
parameter to http(s) URLs), ``timeout`` seconds (default 10), ``api_key`` (sent
as a bearer token).  A read also takes ``runs`` (comma-separated run ids, default
one run 0), a stream ``first_run`` (ISO time, UTC unless it says otherwise) and
``interval`` (seconds between runs, default 3600).
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from marquee.sources.bronze import read_bronze_json, run_bronze_schema, write_bronze
from marquee.sources.feed import bronze_snapshot
from marquee.schemas import PARTITION_COLUMNS
from marquee.workspace import checkpointed

PAGE_SCHEMA = "run_id bigint, page int, fetched_at timestamp_ntz, status int, body string"

# Status of a page that gave no readable answer at all.
UNREACHABLE = 0


def ask(url: str | None, timeout: float = 10, api_key: str | None = None) -> tuple[dt.datetime, int, str]:
    """Request one page: when, its status and its body (or what went wrong)."""
    asked_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        request = urllib.request.Request(url or "")
        if api_key:
            request.add_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return asked_at, response.status or 200, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return asked_at, error.code, error.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException, ValueError) as error:
        # Refused, timed out, missing, cut off or no text: voids this page's run alone.
        return asked_at, UNREACHABLE, str(error)


def fetch_pages(requests: DataFrame, timeout: float = 10, api_key: str | None = None) -> DataFrame:
    """Ask for every row's ``url`` once; rows also name their ``run_id`` and ``page``.

    A task asks for its rows one after the other, so the partitions of ``requests``
    set how many requests run at once.  The answers are kept in the shared folder:
    what follows reads them there instead of asking again.
    """
    def answers(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asked_at, status, body = ask(row["url"], timeout, api_key)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["run_id"]], pa.int64()), pa.array([row["page"]], pa.int32()),
                    pa.array([asked_at], pa.timestamp("us")), pa.array([status], pa.int32()), pa.array([body], pa.string()),
                ], ["run_id", "page", "fetched_at", "status", "body"])

    _send_code()
    return checkpointed(requests.select("run_id", "page", "url").mapInArrow(answers, PAGE_SCHEMA))


def land_runs(requests: DataFrame, folder: str) -> DataFrame:
    """Fetch the requested pages and write the runs whose pages all answered as Bronze."""
    write_bronze(bronze_snapshot(fetch_pages(requests)).drop(*PARTITION_COLUMNS), folder)
    return read_bronze_json(requests.sparkSession, folder, run_bronze_schema())


class PageRequest(InputPartition):
    def __init__(self, run_id: int, page: int):
        super().__init__((run_id, page))
        self.run_id = run_id
        self.page = page


class Endpoint:
    """The feed's address and how to ask it."""

    def __init__(self, options: dict):
        self.url = options["url"]
        self.pages = int(options.get("pages", 5))
        self.language = options.get("language", "en-US")
        self.timeout = float(options.get("timeout", 10))
        self.api_key = options.get("api_key")

    def requests(self, runs) -> list[PageRequest]:
        return [PageRequest(run, page) for run in runs for page in range(1, self.pages + 1)]

    def address(self, run_id: int, page: int) -> str:
        address = self.url.format(page=page, run=run_id)
        if address.startswith(("http://", "https://")):
            joiner = "&" if "?" in address else "?"
            address += joiner + urllib.parse.urlencode({"language": self.language, "page": page})
        return address

    def read(self, partition: PageRequest):
        answer = ask(self.address(partition.run_id, partition.page), self.timeout, self.api_key)
        yield (partition.run_id, partition.page, *answer)


class ListedRunsReader(Endpoint, DataSourceReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.runs = [int(r) for r in str(options.get("runs", "0")).split(",") if r.strip()]

    def partitions(self):
        return self.requests(self.runs)


class DueRunsReader(Endpoint, DataSourceStreamReader):
    """Runs due at ``first_run`` and every ``interval`` seconds after it.

    A run's id is the time it was due, in seconds since 1970.  The offset is the
    earliest time at which the next run may be due, so a restart goes on after the last
    run taken, makes up for those that came due meanwhile, and keeps to this even when
    the interval has changed.  The start is a setting, not the current time: a first
    batch that failed is planned again with the same runs.
    """

    def __init__(self, options: dict):
        super().__init__(options)
        first = dt.datetime.fromisoformat(options["first_run"])
        self.first = int((first if first.tzinfo else first.replace(tzinfo=dt.timezone.utc)).timestamp())
        self.interval = int(options.get("interval", 3600))
        if self.interval < 1:
            raise ValueError("interval must be at least one second")

    def _due_from(self, moment: int) -> int:
        """The first time at or after ``moment`` at which a run is due."""
        return self.first + max(0, -((self.first - moment) // self.interval)) * self.interval

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        return {"next": self._due_from(int(time.time()) + 1)}

    def partitions(self, start: dict, end: dict):
        return self.requests(range(self._due_from(start["next"]), end["next"], self.interval))


class CatalogPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "catalog_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return ListedRunsReader(self.options)

    def streamReader(self, schema):
        return DueRunsReader(self.options)


def _send_code() -> None:
    """This module's code travels with the tasks, so executors need no installed copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    _send_code()
    spark.dataSource.register(CatalogPagesSource)
