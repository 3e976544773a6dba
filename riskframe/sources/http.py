"""Fetching a table of URLs on the executors, with retries."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

# Tasks carry this module's code with them, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_RESULT_SCHEMA = """
    url STRING, attempts INT, succeeded BOOLEAN, http_status INT, body STRING, raw_body BINARY, response_id BIGINT"""
_MAX_BODIES_IN_MEMORY = 256


class Response(NamedTuple):
    """An answer. ``status`` is null if none came; ``final`` says that asking again is pointless.

    ``raw_body`` holds the bytes as they came wherever they are not ``body`` in UTF-8. ``response_id`` orders the
    answers, higher being newer; without one, the time of receipt does.
    """

    status: int | None
    body: str | None = None
    final: bool = False
    raw_body: bytes | None = None
    response_id: int | None = None


# Takes a row of the request table and the number of the attempt, from 1. A failed request is an answer too: an
# exception from a transport fails the task.
Transport = Callable[[Mapping[str, Any], int], Response]


def http_get(
    request: Mapping[str, Any], attempt: int, timeout_seconds: float = 30
) -> Response:
    """The default transport: an HTTP or HTTPS GET of the request's ``url``."""
    try:
        if urlsplit(request["url"]).scheme not in ("http", "https"):
            return Response(None, final=True)
        with urlopen(request["url"], timeout=timeout_seconds) as answer:
            return _decode_response(
                answer.status,
                answer.read(),
                answer.headers.get_content_charset("utf-8"),
            )
    except HTTPError as error:
        return Response(error.code)
    except (OSError, HTTPException):
        return Response(None)
    except ValueError:
        return Response(None, final=True)


def fetch(
    requests: DataFrame,
    transport: Transport = http_get,
    retries: int = 2,
    retry_delay_seconds: float = 10,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Request each row's ``url`` until it answers with status 200 or the retries are used up.

    Only a successful answer's body is returned. The service sees at most ``tasks * connections_per_task``
    requests at a time. Every action on the result fetches again, so write it down before using it.
    """
    if retries < 0:
        raise ValueError("retries must not be negative")
    work = partial(
        _fetch_batches, transport, retries, retry_delay_seconds, connections_per_task
    )
    spread = requests.repartition(
        tasks or requests.sparkSession.sparkContext.defaultParallelism, "url"
    )
    return spread.mapInArrow(work, FETCH_RESULT_SCHEMA)


def raw_response_bytes() -> Column:
    """The body of a row of ``fetch`` exactly as it came."""
    return coalesce("raw_body", col("body").cast("binary"))


def _decode_response(status: int, content: bytes, charset: str) -> Response:
    """Bytes that are no text in their charset become replacement characters. An unknown charset is taken as UTF-8."""
    try:
        in_utf8 = content.decode(charset, "replace").encode(errors="replace")
    except (LookupError, UnicodeError):
        in_utf8 = content.decode(errors="replace").encode()
    return Response(
        status, in_utf8.decode(), raw_body=None if in_utf8 == content else content
    )


def _send_request(
    transport: Transport, attempt: int, request: Mapping[str, Any]
) -> Response:
    answer = transport(request, attempt)
    return (
        answer._replace(response_id=time.time_ns())
        if answer.response_id is None
        else answer
    )


def _fetch_batches(
    transport: Transport,
    retries: int,
    delay: float,
    connections: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Ask for a whole batch, wait once, and ask again for what failed: delays do not add up per URL."""
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            pending, attempt = batch.to_pylist(), 1
            while pending:
                failed = []
                for start in range(0, len(pending), _MAX_BODIES_IN_MEMORY):
                    asked, settled = pending[start : start + _MAX_BODIES_IN_MEMORY], []
                    for request, answer in zip(
                        asked,
                        pool.map(partial(_send_request, transport, attempt), asked),
                    ):
                        if answer.status == 200 or answer.final or attempt > retries:
                            settled.append((request["url"], answer))
                        else:
                            failed.append(request)
                    yield _build_result_batch(settled, attempt)
                pending, attempt = failed, attempt + 1
                if pending:
                    time.sleep(delay)


def _build_result_batch(
    settled: list[tuple[str, Response]], attempt: int
) -> pa.RecordBatch:
    answers = [answer for _, answer in settled]
    return pa.record_batch(
        {
            "url": pa.array([url for url, _ in settled], pa.string()),
            "attempts": pa.array([attempt] * len(answers), pa.int32()),
            "succeeded": pa.array(
                [answer.status == 200 for answer in answers], pa.bool_()
            ),
            "http_status": pa.array([answer.status for answer in answers], pa.int32()),
            "body": pa.array(
                [a.body if a.status == 200 else None for a in answers], pa.string()
            ),
            "raw_body": pa.array(
                [a.raw_body if a.status == 200 else None for a in answers], pa.binary()
            ),
            "response_id": pa.array(
                [answer.response_id for answer in answers], pa.int64()
            ),
        }
    )
