"""The search service as tasks talk to it: bulk requests that write, and sliced searches that read."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple, Protocol

# HTTP statuses that mean "not now" rather than "never".
RETRYABLE_STATUSES = (429, 502, 503, 504)


class Document(NamedTuple):
    """A document with its ``source`` as JSON text. In a bulk request, one without a source is a deletion."""

    index: str
    id: int | str
    source: str | None


class Rejection(NamedTuple):
    document: Document
    status: int
    reason: str


class DeliveryError(RuntimeError):
    """A receiver has refused documents for good."""


class DocumentSink(Protocol):
    """Holds one document per index and id. It is sent to the executors, so it must be picklable."""

    max_documents: int

    def bulk(self, documents: Sequence[Document]) -> list[Rejection]:
        """Insert, replace or delete up to ``max_documents`` documents, and return those not accepted."""

    def search(
        self, index: str, part: int, parts: int, with_source: bool = True
    ) -> Iterator[list[Document]]:
        """Page through one of ``parts`` disjoint slices of an index. Raises unless the whole slice was read."""

    def refresh(self, index: str) -> bool:
        """Make all accepted requests visible to searches, and say whether the index exists."""


def send_documents(
    receiver: DocumentSink, documents: Iterable[Document], pauses: Sequence[float]
) -> int:
    """Send documents in full requests and return their number.

    What the receiver is too busy for is offered again after each of ``pauses``, in seconds.
    """
    remaining, sent = iter(documents), 0
    while request := list(islice(remaining, receiver.max_documents)):
        rejections = receiver.bulk(request)
        for pause in pauses:
            if not rejections or any(
                rejection.status not in RETRYABLE_STATUSES for rejection in rejections
            ):
                break
            time.sleep(pause)
            rejections = receiver.bulk([rejection.document for rejection in rejections])
        if rejections:
            document, status, reason = rejections[0]
            raise DeliveryError(
                f"{len(rejections)} rejected, first {document.index}/{document.id}: {status} {reason}"
            )
        sent += len(request)
    return sent


@dataclass(frozen=True)
class HttpSearchClient:
    """A search service with the Elasticsearch bulk and scroll APIs. ``headers`` carry any credentials."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_documents: int = 500
    timeout_seconds: float = 60

    def bulk(self, documents: Sequence[Document]) -> list[Rejection]:
        def lines(index: str, doc_id: int | str, source: str | None) -> str:
            action = json.dumps(
                {
                    "delete" if source is None else "index": {
                        "_index": index,
                        "_id": doc_id,
                    }
                }
            )
            return f"{action}\n" if source is None else f"{action}\n{source}\n"

        try:
            items = self._call(
                "POST", "_bulk", "".join(lines(*document) for document in documents)
            )["items"]
        except urllib.error.HTTPError as error:
            return [
                Rejection(document, error.code, error.reason) for document in documents
            ]
        except (OSError, http.client.HTTPException) as error:
            # After a timeout or a reset it is unknown what arrived, but sending it again is harmless.
            return [Rejection(document, 503, repr(error)) for document in documents]
        return [
            Rejection(document, outcome["status"], json.dumps(outcome.get("error")))
            for document, item in zip(documents, items, strict=True)
            for action, outcome in item.items()
            if outcome["status"] >= 300
            and (action, outcome["status"]) != ("delete", 404)
        ]

    def search(
        self, index: str, part: int, parts: int, with_source: bool = True
    ) -> Iterator[list[Document]]:
        query = {"size": self.max_documents, "sort": ["_doc"], "_source": with_source}
        if parts > 1:
            query["slice"] = {"id": part, "max": parts}
        page = self._call(
            "POST", f"{urllib.parse.quote(index, safe='')}/_search?scroll=5m", query
        )
        try:
            while True:
                if (
                    page.get("timed_out")
                    or page["_shards"]["successful"] < page["_shards"]["total"]
                ):
                    raise OSError(f"Part of {index} could not be read")
                if not (hits := page["hits"]["hits"]):
                    return
                yield [
                    Document(
                        index,
                        hit["_id"],
                        json.dumps(hit["_source"]) if with_source else None,
                    )
                    for hit in hits
                ]
                page = self._call(
                    "POST",
                    "_search/scroll",
                    {"scroll": "5m", "scroll_id": page["_scroll_id"]},
                )
        finally:
            # A scroll that cannot be closed expires by itself.
            with suppress(OSError):
                self._call(
                    "DELETE", "_search/scroll", {"scroll_id": page.get("_scroll_id")}
                )

    def refresh(self, index: str) -> bool:
        try:
            self._call("POST", f"{urllib.parse.quote(index, safe='')}/_refresh", "")
        except urllib.error.HTTPError as error:
            if error.code == 404:
                return False
            raise
        return True

    def _call(self, method: str, path: str, body: str | dict) -> dict:
        kind, text = (
            ("x-ndjson", body) if isinstance(body, str) else ("json", json.dumps(body))
        )
        headers = {"Content-Type": f"application/{kind}", **self.headers}
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{path}", text.encode(), headers, method=method
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)
