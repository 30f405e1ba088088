"""Price service client that fetches NAV histories from within Spark tasks."""

import http.client
import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.feed.policy import FIRST_ERROR_STATUS, STANDARD_POLICY, RetryPolicy
from fundloom.sources.datasets import NAV_REPLIES, as_ddl

logger = logging.getLogger(__name__)

# Limits how far the other threads can run ahead while the oldest pending scheme is still being retried.
PENDING_PER_THREAD = 32


@dataclass(frozen=True)
class Request:
    """One attempt to fetch the history of ``scheme``, a row of the request table. ``timeout`` is in seconds."""

    scheme: Mapping[str, Any]
    attempt: int
    timeout: float


@dataclass(frozen=True)
class Reply:
    """One row of the reply log. Status and body are None if the connection failed."""

    scheme_code: int
    attempt: int
    fetched_at: datetime
    elapsed_ms: int
    http_status: int | None
    body: str | None

    def succeeded(self, timeout: float) -> bool:
        """Return whether the reply arrived within the timeout with a non-error status and a JSON object body."""
        is_http_ok = self.body is not None and self.http_status < FIRST_ERROR_STATUS
        return (
            is_http_ok
            and self.elapsed_ms <= timeout * 1000
            and _is_json_object(self.body)
        )


# Sends a request and returns the reply's status and body, or raises OSError if there is no reply.
Transport = Callable[[Request], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET transport. Placeholders in ``url_template`` are request table columns, such as ``{scheme_code}``."""

    url_template: str

    def __call__(self, request: Request) -> tuple[int, str | None]:
        url_params = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request.scheme.items()
        }
        url = self.url_template.format_map(url_params)
        try:
            with urllib.request.urlopen(url, timeout=request.timeout) as reply:
                return reply.status or http.HTTPStatus.OK.value, reply.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except urllib.error.HTTPError as http_error:
            return http_error.code, None
        except http.client.HTTPException as error:
            raise ConnectionError(f"broken reply from {url}") from error


@dataclass(frozen=True)
class PriceService:
    """Price service client. Concurrency is capped at ``tasks * threads_per_task``, regardless of cluster size."""

    transport: Transport
    policy: RetryPolicy = STANDARD_POLICY
    tasks: int = 8
    threads_per_task: int = 6
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests_df: DataFrame, run_date: date, log_path: str) -> DataFrame:
        """Fetch each distinct ``scheme_code``, log every attempt to a new ``log_path`` and return the log.

        The log is materialised before it is read, so later actions do not resend the requests. If a scheme
        exhausts its retries, its failed attempts are logged and the other schemes continue.
        """
        schema = StructType.fromDDL(as_ddl(NAV_REPLIES.raw_types))
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for replies in self.fetch_many(
                scheme for batch in batches for scheme in batch.to_pylist()
            ):
                rows = [asdict(reply) | {"run_date": run_date} for reply in replies]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        schemes_df = requests_df.dropna(subset="scheme_code").dropDuplicates(
            ["scheme_code"]
        )
        schemes_df.repartition(self.tasks, "scheme_code").mapInArrow(
            fetch_partition, schema
        ).write.parquet(log_path)
        return requests_df.sparkSession.read.schema(schema).parquet(log_path)

    def fetch_many(self, schemes: Iterable[Mapping[str, Any]]) -> Iterator[list[Reply]]:
        """Run ``fetch_one`` per scheme in a thread pool, yielding results in input order with bounded buffering."""
        with ThreadPoolExecutor(self.threads_per_task) as pool:
            pending = deque()
            for scheme in schemes:
                pending.append(pool.submit(self.fetch_one, scheme))
                if len(pending) > PENDING_PER_THREAD * self.threads_per_task:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)

    def fetch_one(self, scheme: Mapping[str, Any]) -> list[Reply]:
        """Fetch one scheme, retrying until an attempt succeeds or the retries are exhausted."""
        replies = []
        for attempt, timeout in enumerate(self.policy.timeouts, start=1):
            if replies:
                self.sleep(self.policy.pause)
            replies.append(self._send(Request(scheme, attempt, timeout)))
            if replies[-1].succeeded(timeout):
                break
        return replies

    def _send(self, request: Request) -> Reply:
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            status, body = self.transport(request)
        except Exception as error:
            # Any transport exception should fail only this attempt, not the Spark task and its other schemes.
            logger.warning(
                "attempt %d for scheme %s failed: %r",
                request.attempt,
                request.scheme["scheme_code"],
                error,
            )
            status = body = None
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        return Reply(
            request.scheme["scheme_code"],
            request.attempt,
            fetched_at,
            elapsed_ms,
            status,
            body,
        )


def _is_json_object(body: str) -> bool:
    """Validate the body as strictly as ``replies.parse_payload``, so that anything Spark would reject is retried."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return isinstance(json.loads(body, parse_constant=reject_constant), dict)
    except (ValueError, RecursionError):
        return False
