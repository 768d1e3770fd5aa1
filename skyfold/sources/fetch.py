"""Fetching forecasts and landing them as files.

A request asks the forecast service for one place, one day of forecast, dated the day
after the run date. A response succeeds when its status is 2xx and its body is exactly
one JSON value; a JSON error object sent with 2xx still counts as a success. Every
request yields an outcome row and nothing raises. Successful bodies are landed as
one-line JSON files whose names carry the date, place and fetch, so a second fetch of a
place and date never replaces the first.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import casts
from skyfold.functions import jsontext as J
from skyfold.functions.documents import split_documents
from skyfold.functions.joins import materialize
from skyfold.sources.files import open_folder, write_file, write_files

SUCCESS_MESSAGE = " forecast details stored in S3 bucket successfully"


def plan_requests(places: DataFrame, run_ts) -> DataFrame:
    """One request per active place: its query text as stored, one day, the day after the run."""
    run_day = casts.utc_date(F.lit(run_ts).cast("timestamp"))
    return places.where(F.col("active") == F.lit(True)).select(
        "place_id",
        "q",
        F.lit("1").alias("days"),
        F.date_format(F.date_add(run_day, 1), "yyyy-MM-dd").alias("dt"),
    )


def with_response_ids(requests: DataFrame, run_ts) -> DataFrame:
    """Add ``response_id``: the same for the same place and run, another for any other."""
    run = F.unix_micros(F.lit(run_ts).cast("timestamp"))
    return requests.withColumn("response_id", F.shiftrightunsigned(F.xxhash64("place_id", run), 1))


class Request(NamedTuple):
    """One attempt to get a place's forecast; ``attempt`` counts from 1."""

    response_id: int
    place_id: int
    q: str
    days: str
    dt: str
    attempt: int = 1


class Answer(NamedTuple):
    """What came of a request. ``wait`` is how many seconds the service asks to wait before the next."""

    status_code: int | None
    body: str | None = None
    error: str | None = None
    wait: float = 0.0


@dataclass(frozen=True)
class Retries:
    """Up to ``attempts`` requests in all, ``pause`` seconds before the second and twice as long before each further one."""

    attempts: int = 3
    pause: float = 1.0

    def again(self, request: Request, answer: Answer) -> float | None:
        """The seconds to wait before repeating a failed request, or None if it is settled."""
        status = answer.status_code
        refused = status is not None and 400 <= status < 500 and status != 429
        good = status is not None and 200 <= status < 300 and _is_json(answer.body)
        if good or refused or request.attempt >= self.attempts:
            return None
        return max(self.pause * 2 ** (request.attempt - 1), answer.wait)


def _is_json(body: str | None) -> bool:
    accepted, _, values = split_documents((body or "").encode("utf-8", "replace"), gunzip=False)
    return accepted and len(values) == 1


class AnswerLog:
    """Settled requests, each a small file in a shared folder, so that no restart sends them again."""

    def __init__(self, root: str):
        self.files, self.base = open_folder(root)

    def find(self, request: Request) -> dict | None:
        path = f"{self.base}/{request.response_id}.json"
        if self.files.get_file_info(path).type == FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def add(self, request: Request, found: dict) -> None:
        write_file(self.files, f"{self.base}/{request.response_id}.json", json.dumps(found).encode())


def settle(requests: list[Request], transport: Callable[[Request], Answer], retries: Retries, known: AnswerLog | None) -> list[dict]:
    """Send every request until it is settled. While one waits for its next attempt, others are sent."""
    found: dict[int, dict] = {}
    due = []
    for i, request in enumerate(requests):
        before = known.find(request) if known else None
        if before is None:
            due.append((0.0, i, request))
        else:
            found[i] = before
    while due:
        at, i, request = heappop(due)
        time.sleep(max(at - time.monotonic(), 0))
        sent = time.time_ns() // 1000
        try:
            answer = Answer(*transport(request))
        except Exception as err:
            answer = Answer(None, None, f"{type(err).__name__}: {err}")
        wait = retries.again(request, answer)
        if wait is not None:
            heappush(due, (time.monotonic() + wait, i, request._replace(attempt=request.attempt + 1)))
            continue
        found[i] = {"sent": sent, "status_code": answer.status_code, "error": answer.error, "body": answer.body, "attempts": request.attempt}
        if known:
            known.add(request, found[i])
    return [found[i] for i in range(len(requests))]


def fetch(
    requests: DataFrame,
    transport: Callable[[Request], Answer],
    tasks: int = 32,
    retries: Retries = Retries(),
    answers: str | None = None,
) -> DataFrame:
    """Send every request and return it with its last response, as ``api_responses`` records them, and its ``attempts``.

    ``requests`` has ``response_id, place_id, q, days, dt``. They are dealt over ``tasks``
    tasks, so at most that many are sent at a time. What ``transport`` raises becomes the
    error. ``answers`` is a shared folder that records settled requests by ``response_id``: a
    task or job that starts again asks only for the rest. Without it, store the result once
    before using it twice, or the requests are sent again.
    """

    def call(batches):
        known = AnswerLog(answers) if answers else None
        for pdf in batches:
            asked = [Request(*row) for row in pdf.itertuples(index=False)]
            columns = ["sent", "status_code", "error", "body", "attempts"]
            found = pd.DataFrame(settle(asked, transport, retries, known), index=pdf.index, columns=columns)
            yield pdf.join(found.astype({"sent": "int64", "status_code": "Int32", "attempts": "int32"}))

    asked = requests.select("response_id", "place_id", "q", "days", "dt").repartition(tasks, "response_id")
    schema = (
        "response_id long, place_id long, q string, days string, dt string, "
        "sent long, status_code int, error string, body string, attempts int"
    )
    return asked.mapInPandas(call, schema).select(
        "response_id", "place_id", "q", "days", "dt",
        F.timestamp_micros("sent").alias("requested_ts"), "status_code", "error", "body", "attempts",
    )


def seconds_to_wait(retry_after: str | None) -> float:
    """The value of a Retry-After header, seconds or a date, as seconds from now; 0 if absent or unreadable."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        return max(parsedate_to_datetime(text).timestamp() - time.time(), 0.0)
    except ValueError:
        return 0.0


def http_transport(url: str, headers: dict[str, str], timeout: float = 30.0):
    """A transport that sends a GET with query parameters ``q``, ``days`` and ``dt``."""

    def transport(request: Request) -> Answer:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"q": request.q, "days": request.days, "dt": request.dt})
        req = urllib.request.Request(f"{url}?{query}", headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return Answer(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            wait = seconds_to_wait(err.headers.get("Retry-After"))
            return Answer(err.code, err.read().decode("utf-8", "replace"), None, wait)

    return transport


def succeeded(status_code: Column, body: Column) -> Column:
    return F.coalesce(status_code.between(200, 299) & J.is_single_value(body), F.lit(False))


def failure_message(status_code: Column, error: Column, body: Column) -> Column:
    return (
        F.when(status_code.isNull(), F.coalesce(error, F.lit("no response received")))
        .when(~status_code.between(200, 299), F.format_string("HTTP status %d", status_code))
        .when(body.isNull(), F.lit("empty response body"))
        .otherwise(F.lit("response body is not a single JSON value"))
    )


def outcomes(responses: DataFrame, with_names: bool = False) -> DataFrame:
    """Per response: status code 200 or 500, status Success or Failure, and a message;
    with ``with_names``, also the landed file name of a success (NULL for a failure)."""
    return responses.select("response_id", *_outcome_columns(), *([_landed_if_ok()] if with_names else []))


def _landed_if_ok() -> Column:
    ok = succeeded(F.col("status_code"), F.col("body"))
    return F.when(ok, landed_name(F.col("dt"), F.col("place_id"), F.col("response_id"))).alias("landed_name")


def _outcome_columns() -> list[Column]:
    ok = succeeded(F.col("status_code"), F.col("body"))
    return [
        F.when(ok, 200).otherwise(500).cast("int").alias("status_code"),
        F.when(ok, "Success").otherwise("Failure").alias("status"),
        F.when(ok, F.concat(F.col("dt"), F.lit(SUCCESS_MESSAGE)))
        .otherwise(failure_message(F.col("status_code"), F.col("error"), F.col("body")))
        .alias("message"),
    ]


def landed_name(dt: Column, place_id: Column, response_id: Column) -> Column:
    """``forecast_details_<dt>_<place>_<fetch>.json``: unique per fetch."""
    return F.format_string("forecast_details_%s_%d_%d.json", dt, place_id, response_id)


def landing_folder(requested_ts: Column) -> Column:
    """``yyyy/MM/dd`` of the fetch time (UTC), the folder a landed file goes into."""
    return F.date_format(casts.utc_date(requested_ts), "yyyy/MM/dd")


def successful_documents(responses: DataFrame) -> DataFrame:
    """``(response_id, name, content, relpath)`` of every successful response."""
    ok = succeeded(F.col("status_code"), F.col("body"))
    name = landed_name(F.col("dt"), F.col("place_id"), F.col("response_id"))
    return responses.where(ok).select(
        "response_id",
        name.alias("name"),
        J.normalize(F.col("body")).alias("content"),
        F.concat_ws("/", landing_folder(F.col("requested_ts")), name).alias("relpath"),
    )


def resolve_places(places: DataFrame) -> DataFrame:
    """Every registration with the id of the earliest one of the same place, and their number.

    Registrations are of one place when coordinates and query text agree; case and white space
    around the text don't matter.
    """
    text = F.regexp_replace("q", r"(?U)^\s+|\s+\z", "")
    keyed = places.select("place_id", "added_ts", F.struct("lat", "lon", F.upper(text).alias("q")).alias("place"))
    real = keyed.groupBy("place").agg(
        F.min(F.struct("added_ts", "place_id"))["place_id"].alias("real_place_id"), F.count(F.lit(1)).alias("registrations")
    )
    same = keyed["place"].eqNullSafe(real["place"])
    return keyed.join(real, same).select("place_id", "real_place_id", "registrations")


def land(responses: DataFrame, landing_root: str) -> int:
    """Write every successful body under ``landing_root``; returns the number of files."""
    return write_files(successful_documents(responses), landing_root).count()


def fetch_places(
    places: DataFrame,
    run_ts,
    transport: Callable[[Request], Answer],
    landing_root: str,
    tasks: int = 32,
    retries: Retries = Retries(),
    answers: str | None = None,
) -> DataFrame:
    """Fetch the forecast of every active place, land the successes, and return each request's outcome.

    The responses are stored before they are judged and landed, so each request is sent until it is
    settled and then no more. With ``answers``, a shared folder, that holds for a run that is started again, too.
    """
    requests = with_response_ids(plan_requests(places, run_ts), run_ts)
    return land_and_report(materialize(fetch(requests, transport, tasks, retries, answers)), landing_root)


def land_and_report(responses: DataFrame, landing_root: str) -> DataFrame:
    """Land the successful responses; return each request with its outcome, attempts and what was landed."""
    land(responses, landing_root)
    ok = succeeded(F.col("status_code"), F.col("body"))
    content = F.when(ok, J.normalize(F.col("body"))).alias("content")
    return responses.select("place_id", "q", "days", "dt", *_outcome_columns(), _landed_if_ok(), content, "attempts")


def json_normalize(responses: DataFrame) -> DataFrame:
    """Per non-NULL body: whether it is exactly one JSON value, and that value as compact JSON."""
    return responses.where(F.col("body").isNotNull()).select(
        "response_id", J.is_single_value(F.col("body")).alias("valid"), J.normalize(F.col("body")).alias("normalized")
    )


def coverage(places: DataFrame, responses: DataFrame) -> DataFrame:
    """Per place and requested forecast date: fetch attempts and successes.

    Places that were never fetched get one row with a NULL date and no attempts, so a
    place the feed silently misses shows up. Responses are counted per place and date
    with map-side combine before they meet the places table.
    """
    ok = succeeded(F.col("status_code"), F.col("body"))
    per_day = responses.groupBy("place_id", "dt").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes")
    )
    fetched = per_day.join(places.select("place_id", "active"), "place_id", "left")
    never = places.join(per_day.select("place_id").distinct(), "place_id", "left_anti").select(
        "place_id", F.lit(None).cast("string").alias("dt"), F.lit(0).cast("long").alias("attempts"),
        F.lit(0).cast("long").alias("successes"), "active",
    )
    return fetched.select("place_id", "dt", "attempts", "successes", "active").unionByName(never).withColumn(
        "covered", F.col("successes") > 0
    )
