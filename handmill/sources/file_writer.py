"""Executor-side code that writes each upload as a file in the landing directory."""

import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Serialize this module with each task so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leaves room for the ids within the 255-byte file name limit.
_MAX_NAME_LENGTH = 200


def build_landing_path(file_id: int, capture_id: int, file_path: str) -> str:
    """Return an upload's relative landing path: its original path with its ids in the file name.

    The client-supplied path is escaped to prevent path traversal, glob expansion, and a leading
    '.' or '_' that would hide it from Spark.
    """
    *dirs, name = (
        quote(part, safe=" ()")[-_MAX_NAME_LENGTH:] for part in file_path.split("/")
    )
    sanitized_dirs = [
        f"~{dir_name}" if dir_name[0] in "._" else dir_name
        for dir_name in dirs
        if dir_name
    ]
    return "/".join([*sanitized_dirs, f"c{capture_id}_f{file_id}_{name}"])


def write_files(
    landing_uri: str, uploads: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the uploads and yield the file count for each batch.

    Each file is written to a temporary path and renamed once complete, so streams never read a
    partial file and task retries are idempotent.
    """
    file_system, root = FileSystem.from_uri(quote(landing_uri, safe=":/@"))
    for batch in uploads:
        for upload, text in zip(
            batch.drop_columns("file_text").to_pylist(), batch["file_text"]
        ):
            target_path = f"{root}/{build_landing_path(**upload)}"
            target_dir = target_path.rpartition("/")[0]
            temp_path = f"{target_dir}/.{uuid.uuid4().hex}.part"
            file_system.create_dir(target_dir)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                # The Arrow buffer is already UTF-8; a Python string could use up to 4x the memory.
                stream.write(text.as_buffer() or b"")
            file_system.move(temp_path, target_path)
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})
