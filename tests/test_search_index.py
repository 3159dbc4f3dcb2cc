"""Tests for bulk indexing and index reads. HTTP calls are stubbed, so no test opens a port."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rollcall.jobs.indexing import top_centers_in_index
from rollcall.jobs.monthly import deliver_reports, delivery_records, snapshot_names
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.documents import to_documents
from rollcall.sinks.receivers import (
    DeliveryError,
    Document,
    HttpSearchClient,
    Rejection,
    send_documents,
)
from rollcall.sinks.search_index import upsert_documents, replace_index
from rollcall.sources.log_index import read_log_dump
from rollcall.sources.search_index import read_index
from rollcall.sources.tables import Tables
from tests.support import to_multiset, configured, day, write_tables
from tests.tiny_service import TINY_SERVICE

# The URL and API key are dummy test values.
SERVICE = HttpSearchClient(
    "https://search.invalid/", {"Authorization": "ApiKey made-up"}
)
DOCUMENTS = [
    Document("people", 1, '{"name":"하늘"}'),
    Document("people", 2, '{"name":null}'),
]


@pytest.fixture
def answer_with(monkeypatch):
    """Stub each HTTP response with an error code, an exception, a body, or a list of per-document statuses."""
    requests = []

    def stub_responses(*responses):
        def urlopen(request, timeout):
            response = responses[len(requests)]
            requests.append(request)
            if isinstance(response, int):
                raise urllib.error.HTTPError(
                    request.full_url, response, "refused", {}, None
                )
            if isinstance(response, Exception):
                raise response
            body = (
                {"items": [{"index": {"status": code}} for code in response]}
                if isinstance(response, list)
                else response
            )
            return io.BytesIO(json.dumps(body).encode())

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return requests

    return stub_responses


def make_documents(spark, count, version):
    return to_documents(
        spark.range(count), "n", F.col("id"), F.struct(F.lit(version).alias("version"))
    )


@dataclass(frozen=True)
class FileBackedSearchService:
    """Fake search service that stores one file per document. Reads and writes on the ``broken`` index fail."""

    folder: Path
    broken: str = ""
    max_documents: int = 7

    def bulk(self, documents):
        assert len(documents) <= self.max_documents
        for index, doc_id, source in (
            document for document in documents if document.index != self.broken
        ):
            (self.folder / index).mkdir(parents=True, exist_ok=True)
            (self.folder / index / str(doc_id)).write_text(source or "")
        return [
            Rejection(document, 400, "broken")
            for document in documents
            if document.index == self.broken
        ]

    def search(self, index, slice_id, num_slices, with_source=True):
        if index == self.broken and slice_id == 1:
            raise OSError("slice lost")
        for path in (self.folder / index).iterdir():
            if int(path.name) % num_slices == slice_id and (text := path.read_text()):
                yield [Document(index, path.name, text if with_source else None)]

    def refresh(self, index):
        return (self.folder / index).exists()


def test_upsert_overwrites_documents_regardless_of_batching(spark, tmp_path):
    service = FileBackedSearchService(tmp_path)
    assert upsert_documents(make_documents(spark, 100, 1), service, senders=2) == 100
    assert upsert_documents(make_documents(spark, 60, 2), service, senders=3) == 60
    expected = [
        ("n", str(n), f'{{"version":{2 if n < 60 else 1}}}') for n in range(100)
    ]
    assert to_multiset(read_index(spark, service, "n", readers=3)) == to_multiset(
        expected
    )


class SingleIndexSearchService(FileBackedSearchService):
    """A search service that refuses a request for several indices."""

    def bulk(self, documents):
        if len({document.index for document in documents}) > 1:
            return [
                Rejection(document, 400, "several indices") for document in documents
            ]
        return super().bulk(documents)


def test_upsert_groups_unsorted_documents_by_index_and_keeps_last_version(
    spark, tmp_path
):
    documents_df = spark.range(84, numPartitions=1).select(
        F.concat(F.lit("n"), F.col("id") % 3).alias("_index"),
        (F.col("id") % 42).alias("_id"),
        F.struct("id").alias("_source"),
    )
    service = SingleIndexSearchService(tmp_path)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert upsert_documents(documents_df, service) == 84
    indexed_docs = [
        document
        for i in range(3)
        for page in service.search(f"n{i}", 0, 1)
        for document in page
    ]
    assert to_multiset(indexed_docs) == to_multiset(
        (f"n{n % 3}", str(n), f'{{"id":{n + 42}}}') for n in range(42)
    )


def test_upsert_writes_all_documents_when_partition_exceeds_buffer(spark, tmp_path):
    source = F.struct(F.repeat(F.lit("x"), 500_000).alias("text"))
    documents_df = to_documents(
        spark.range(45, numPartitions=1), "n", F.col("id"), source
    )
    assert upsert_documents(documents_df, FileBackedSearchService(tmp_path)) == 45
    assert sorted(int(path.name) for path in (tmp_path / "n").iterdir()) == list(
        range(45)
    )


def test_replace_index_deletes_stale_documents(spark, tmp_path):
    service = FileBackedSearchService(tmp_path)
    service.bulk([Document("other", 50, "{}")])
    for count, deleted_count in [(10, 0), (4, 6), (0, 4)]:
        assert replace_index(
            make_documents(spark, count, 1), "n", service, senders=2
        ) == (count, deleted_count)
        assert sorted(int(page[0].id) for page in service.search("n", 0, 1)) == list(
            range(count)
        )
    assert len(list(service.search("other", 0, 1))) == 1


def test_rejected_document_fails_run_and_index_is_not_recorded_as_delivered(
    spark, tmp_path
):
    *other_indices, last_index = snapshot_names(DEFAULTS)
    tables = Tables(spark, write_tables(tmp_path / "input", **TINY_SERVICE))
    target = str(tmp_path / "target")
    with pytest.raises(PythonException, match="400 broken"):
        deliver_reports(
            tables,
            target,
            FileBackedSearchService(tmp_path / "service", broken=last_index),
            DEFAULTS,
            "first",
        )
    assert {
        row.index_name for row in delivery_records(spark, target, "first").collect()
    } == set(other_indices)


def test_top_centers_reads_only_run_date_index_and_fails_on_partial_read(
    spark, tmp_path
):
    posts = [
        json.dumps({"menu": "album", "action": "create", "center": center})
        for center in (12, "12", 5, "-", 1.5)
    ]
    for index in ("logstash-2024.01.15", "logstash-2024.01.16"):
        FileBackedSearchService(tmp_path).bulk(
            [Document(index, doc_id, post) for doc_id, post in enumerate(posts)]
        )
    service = FileBackedSearchService(tmp_path, broken="logstash-2024.01.16")

    assert to_multiset(
        top_centers_in_index(spark, service, DEFAULTS, readers=3)
    ) == to_multiset([(12, 2, 1, 2), (5, 1, 2, 2)])
    assert (
        top_centers_in_index(spark, service, Settings(day("2024-01-14"))).collect()
        == []
    )
    with pytest.raises(Exception, match="slice lost"):
        top_centers_in_index(spark, service, Settings(day("2024-01-16")), readers=2)


def test_read_log_dump_prunes_files_by_date_and_reports_unparseable_fields(
    spark, tmp_path
):
    (tmp_path / "log-2024.01.15.json").write_text(
        json.dumps({"_id": "a", "_source": {"center": "-", "user_id": "7"}})
    )
    # Deliberately malformed JSON: any job that reads this file will fail.
    (tmp_path / "log-2024.01.16.json").write_text("{torn")
    log_df = read_log_dump(spark, str(tmp_path)).filter("log_date = '2024-01-15'")
    assert log_df.select("center", "user_id", "unreadable").collect() == [
        (None, 7, ["center"])
    ]


def test_http_search_uses_sliced_scroll_and_rejects_partial_results(answer_with):
    def make_page(*ids, successful=2):
        hits = [{"_id": doc_id, "_source": {}} for doc_id in ids]
        return {
            "_scroll_id": "s",
            "_shards": {"total": 2, "successful": successful},
            "hits": {"hits": hits},
        }

    requests = answer_with(
        make_page("a", "b"),
        make_page("c"),
        make_page(),
        {},
        make_page("a", successful=1),
        {},
        404,
    )
    assert [
        [document.id for document in page] for page in SERVICE.search("log", 1, 4)
    ] == [["a", "b"], ["c"]]
    assert (
        json.loads(requests[0].data)["slice"] == {"id": 1, "max": 4}
        and requests[3].get_method() == "DELETE"
    )
    with pytest.raises(OSError, match="Part of log"):
        list(SERVICE.search("log", 0, 1))
    assert not SERVICE.refresh("missing")


def test_deleting_missing_document_is_not_a_rejection(answer_with):
    requests = answer_with({"items": [{"delete": {"status": 404}}]})
    assert SERVICE.bulk([Document("people", "3", None)]) == []
    assert requests[0].data == b'{"delete": {"_index": "people", "_id": "3"}}\n'


def test_timeouts_and_resets_are_retried(answer_with):
    answer_with(TimeoutError(), ConnectionResetError(), [201, 201])
    assert send_documents(SERVICE, DOCUMENTS, pauses=(0, 0)) == 2


def test_http_requests_use_the_bulk_format(answer_with):
    requests = answer_with([201, 200])
    assert send_documents(SERVICE, DOCUMENTS, pauses=()) == 2

    (request,) = requests
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://search.invalid/_bulk",
    )
    assert request.get_header("Authorization") == "ApiKey made-up"
    assert request.data.decode() == (
        '{"index": {"_index": "people", "_id": 1}}\n{"name":"하늘"}\n'
        '{"index": {"_index": "people", "_id": 2}}\n{"name":null}\n'
    )
    assert "made-up" not in repr(SERVICE)


def test_retries_only_documents_with_transient_errors(answer_with):
    requests = answer_with(503, [201, 429], [201])
    assert send_documents(SERVICE, DOCUMENTS, pauses=(0, 0)) == 2
    assert [request.data.count(b"_id") for request in requests] == [2, 2, 1]


@pytest.mark.parametrize("answers", [([201, 400],), (401,), (429, 429)])
def test_raises_on_permanent_errors_or_exhausted_retries(answer_with, answers):
    requests = answer_with(*answers)
    with pytest.raises(DeliveryError):
        send_documents(SERVICE, DOCUMENTS, pauses=(0,))
    assert len(requests) == len(answers)
