"""Page sources: a live portal that executors call in parallel, or its recorded responses."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, monotonically_increasing_id

from rxmirror.functions.times import timestamp_ntz_literal, utc_now
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.pages import PAGE_SIZE, plan_offsets, with_item_count
from rxmirror.scratch import written
from rxmirror.sources.schemas import FETCHES


@dataclass(frozen=True)
class Crawl:
    """Runs (``run_id``, ``job_name``, ``started_at``, ``total_count``) and their fetches."""

    runs: DataFrame
    fetches: DataFrame
    page_size: int = PAGE_SIZE


@dataclass(frozen=True)
class ArchivedCrawl:
    """Completed runs and their raw items, numbered by ``record_id``. Also a ``PageSource``.

    Items that belong to other runs are ignored.
    """

    runs: DataFrame
    items: DataFrame
    page_size: int = PAGE_SIZE

    def crawl(self) -> "ArchivedCrawl":
        return self


class PageSource(Protocol):
    def crawl(self) -> Crawl | ArchivedCrawl:
        """Crawl the source once."""


@dataclass(frozen=True)
class RecordedPortal:
    """Replays recorded fetches, including their retries, without delays."""

    runs: DataFrame
    fetches: DataFrame

    def crawl(self) -> Crawl:
        return Crawl(self.runs, self.fetches)


# Takes a job name, an offset and a page size, and returns the HTTP status and body. A timeout
# or connection failure raises OSError. A transport runs on executors, so it must be picklable.
Transport = Callable[[str, int, int], tuple[int, str]]


@dataclass(frozen=True)
class HttpTransport:
    """Sends the portal's listing request to ``url`` as an HTTP POST.

    ``filters`` maps each job to the search filter that selects its subset of the registry; a job
    without a filter lists all records. Pass cookies and tokens in ``headers``.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    filters: Mapping[str, Mapping] = field(default_factory=dict)
    active: bool = True
    timeout_seconds: float = 60.0

    def request(
        self, job_name: str, skip_count: int, page_size: int
    ) -> urllib.request.Request:
        # These field names are defined by the portal's listing API.
        payload = {
            "SoDangKyThuoc": self.filters.get(job_name, {}),
            "KichHoat": self.active,
            "skipCount": skip_count,
            "maxResultCount": page_size,
            "sorting": None,
        }
        headers = {"Content-Type": "application/json", **self.headers}
        return urllib.request.Request(self.url, json.dumps(payload).encode(), headers)

    def __call__(
        self, job_name: str, skip_count: int, page_size: int
    ) -> tuple[int, str]:
        request = self.request(job_name, skip_count, page_size)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings for a crawl. The rate is the total across all ``workers``."""

    requests_per_second: float | None = 1.0
    workers: int = 4
    max_attempts: int = 5
    retry_pause_seconds: float = 5.0

    @property
    def seconds_between_requests(self) -> float:
        """The minimum interval between requests from a single worker."""
        return (
            self.workers / self.requests_per_second if self.requests_per_second else 0.0
        )


@dataclass(frozen=True)
class LivePortal:
    """Starts one run per job: requests its total count, then fetches its pages on the executors.

    Responses are materialized as they arrive, so downstream steps never call the portal again.
    """

    spark: SparkSession
    transport: Transport
    job_names: Sequence[str]
    policy: FetchPolicy = FetchPolicy()
    page_size: int = PAGE_SIZE

    def crawl(self) -> Crawl:
        started_at = utc_now()
        first_run_id = time.time_ns()
        jobs = self.spark.createDataFrame(
            list(enumerate(self.job_names, first_run_id)),
            "run_id bigint, job_name string",
        )
        probes = self._fetch(
            jobs.withColumn("skip_count", lit(0).cast("long")), page_size=1
        )
        counts = (
            with_item_count(probes)
            .where(isnotnull("item_count"))
            .select("run_id", col("listed_count").alias("total_count"))
        )
        runs = written(
            jobs.withColumn("started_at", timestamp_ntz_literal(started_at)).join(
                counts, "run_id", "left"
            )
        ).rows
        page_requests = lookup_join(
            plan_offsets(runs, self.page_size), jobs, ["run_id"], "skip_count"
        )
        return Crawl(runs, self._fetch(page_requests, self.page_size), self.page_size)

    def _fetch(self, wanted: DataFrame, page_size: int) -> DataFrame:
        fetch_partition = partial(_fetch_pages, self.transport, self.policy, page_size)
        schema_without_id = FETCHES[1:]
        responses = wanted.repartition(self.policy.workers).mapInPandas(
            fetch_partition, schema_without_id
        )
        return written(
            responses.withColumn("fetch_id", monotonically_increasing_id())
        ).rows


def _has_valid_items(body: str | None) -> bool:
    try:
        items = json.loads(body)["result"]["items"]
    except (ValueError, TypeError, KeyError):
        return False
    return isinstance(items, list) and all(
        item is None or isinstance(item, dict) for item in items
    )


def _fetch_pages(
    transport: Transport,
    policy: FetchPolicy,
    page_size: int,
    wanted: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Fetch one partition's pages with rate limiting and retries, yielding one row per attempt."""
    next_request_time = time.monotonic()
    for page in (page for batch in wanted for page in batch.itertuples()):
        for _ in range(policy.max_attempts):
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            start_time = time.monotonic()
            fetched_at = utc_now()
            next_request_time = start_time + policy.seconds_between_requests
            try:
                status, body = transport(page.job_name, int(page.skip_count), page_size)
                elapsed_ms = int(1000 * (time.monotonic() - start_time))
            except (OSError, HTTPException):
                status = body = elapsed_ms = None
            yield pd.DataFrame(
                [(page.run_id, page.skip_count, fetched_at, status, elapsed_ms, body)]
            )
            if _has_valid_items(body):
                break
            next_request_time = max(
                next_request_time, time.monotonic() + policy.retry_pause_seconds
            )
