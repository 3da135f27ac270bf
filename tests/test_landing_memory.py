"""Test that uploads reach Python workers in small batches, using synthetic padded events."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from handmill.sources import landing
from handmill.sources.file_writer import write_files
from tests.builders import NOON

NUM_FILES = 100


@pytest.fixture
def large_uploads(monkeypatch) -> list[dict]:
    """Return 20 MB of uploads and patch the landing writer to fail on batches over 4 MB."""

    def write_with_batch_limit(uri, batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from write_files(uri, [batch])

    monkeypatch.setattr(landing, "write_files", write_with_batch_limit)
    return [
        {
            "file_id": file_id,
            "capture_id": 7,
            "file_path": f"a/{file_id}.json",
            "uploaded_at": NOON,
            "file_text": json.dumps([{"timestamp": file_id, "Note": "x" * 200_000}]),
        }
        for file_id in range(NUM_FILES)
    ]


def test_read_job_lands_files_in_small_batches(run_job, large_uploads):
    events = run_job("source_files_read", event_files=large_uploads)
    assert [event[:3] for event in events] == [
        (file_id, 0, 7) for file_id in range(NUM_FILES)
    ]


def test_merge_job_lands_files_in_small_batches(run_job, large_uploads):
    existing_events = [
        {"event_id": 1, "capture_id": 7, "loaded_at": NOON, "timestamp_ms": 0}
    ]
    merged = run_job(
        "source_merge_new_files", event_files=large_uploads, api_events=existing_events
    )
    assert merged == [(7, 1, NUM_FILES, NUM_FILES - 1, NUM_FILES)]


def test_large_upload_is_written_without_decoding(tmp_path):
    texts = ["\N{PLAYING CARD ACE OF SPADES}" + "x" * 8_000_000, "", None]
    uploads = pa.RecordBatch.from_pylist(
        [
            {
                "file_id": file_id,
                "capture_id": 7,
                "file_path": "a.json",
                "file_text": text,
            }
            for file_id, text in enumerate(texts)
        ]
    )
    tracemalloc.start()
    try:
        list(write_files(tmp_path.as_uri(), [uploads]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1_000_000
    written_texts = [file.read_text("utf-8") for file in sorted(tmp_path.iterdir())]
    assert written_texts == [texts[0], "", ""]
