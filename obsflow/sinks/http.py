"""POST each row as a JSON body to an HTTP endpoint.

Requests are sent from the executors, partition by partition.  A task that
is retried sends its rows again, so delivery is at least once.  The URL is
never logged or put into error messages, since it may carry an access key.
"""

from __future__ import annotations

import os
import sys
import time
import urllib.error
import urllib.request
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame

JSON_HEADERS = {"Content-Type": "application/json"}


class UrllibTransport:
    """Sends requests with a timeout and a bounded number of retries."""

    def __init__(self, timeout: float = 10.0, retries: int = 3, backoff: float = 0.5):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def post(self, url: str, body: bytes, headers: dict[str, str]) -> int:
        last = None
        for attempt in range(self.retries + 1):
            req = urllib.request.Request(url, data=body, headers=headers, method="POST")
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status
            except urllib.error.HTTPError as e:
                if e.code < 500:
                    return e.code
                last = e.code
            except (urllib.error.URLError, OSError) as e:
                last = type(e).__name__
            time.sleep(self.backoff * (2 ** attempt))
        raise ConnectionError(f"POST failed after {self.retries + 1} attempts ({last})")


class RecordingTransport:
    """Writes each request body to a file in a folder instead of sending it;
    for dry runs and tests.  The folder must be a local or mounted path
    (``file:`` URIs are accepted) that every executor can write to."""

    def __init__(self, folder: str):
        if folder.startswith("file://"):
            folder = folder[len("file://"):]
        elif folder.startswith("file:"):
            folder = folder[len("file:"):]
        if "://" in folder:
            raise ValueError("RecordingTransport needs a local or mounted folder")
        self.folder = folder

    def post(self, url: str, body: bytes, headers: dict[str, str]) -> int:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "wb") as f:
            f.write(body)
        return 200


def post_rows(df: DataFrame, url: str, transport, body_col: str = "value") -> None:
    """POSTs each row's ``body_col`` (JSON text) with a JSON content type.

    Fails the task on a response outside 2xx, after the transport's retries.
    """
    # The sender and the transports of this module travel with the task
    # (pickled by value), so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send(rows):
        for row in rows:
            text = row[0]
            if text is None:
                continue
            status = transport.post(url, text.encode("utf-8"), JSON_HEADERS)
            if not 200 <= int(status) < 300:
                raise RuntimeError(f"endpoint answered {status}")

    df.select(body_col).foreachPartition(send)
