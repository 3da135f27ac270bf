"""Write to and read from the landing directory tree, which holds event files for ingestion."""

import logging
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import literal
from handmill.session import limit_listing_parallelism, temporary_settings
from handmill.sources.file_writer import write_files
from handmill.storage import files
from handmill.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Extracts the capture id and upload number from client paths such as c7/2024/01/05/log-12.json.
UPLOAD_PATH_PATTERN = "/c([0-9]+)/(?:[0-9]+/)*(?:log-([0-9]+))?[^/]*$"
UNKNOWN_CAPTURE = 0

_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
# Matches the ids that `land_uploads` embeds in file names.
_FILE_NAME_IDS_PATTERN = "/c(-?[0-9]+)_f(-?[0-9]+)_[^/]*$"
_BYTES_PER_TASK = 128 << 20
# Keep batches small: each row is an entire file, and a Python worker holds a full batch in memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def land_uploads(uploads: DataFrame, landing_dir: str) -> int:
    """Write the uploads to the landing directory from the executors and return the file count."""
    spark = uploads.sparkSession
    files.make_folder(spark, landing_dir)
    uri = files.qualify_path(spark, landing_dir).replace("s3a://", "s3://", 1)
    counts_df = uploads.select(
        "file_id", "capture_id", "file_path", "file_text"
    ).mapInArrow(partial(write_files, uri), "files bigint")
    with temporary_settings(spark, _SMALL_BATCH_SETTINGS):
        return counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]


def land_in_scratch(uploads: DataFrame) -> str:
    """Land the uploads in a new application-scoped scratch directory and return its path."""
    landing_dir = new_scratch_path(uploads.sparkSession)
    land_uploads(uploads, landing_dir)
    return landing_dir


def read_landing(
    spark: SparkSession, landing_dir: str, path_pattern: str = UPLOAD_PATH_PATTERN
) -> DataFrame:
    """Recursively read non-empty `.json` files, one row per file.

    The columns are file_id, capture_id, file_path and file_text. The ids are extracted from names
    like `c7_f12_log.json`, falling back to the regex `path_pattern`: its first group is the capture
    id, and its optional second group is a unique upload number, which defaults to a hash of the
    path. Files with no capture id in their path are treated as one log, `UNKNOWN_CAPTURE`.
    """
    with limit_listing_parallelism(spark):
        text_df = spark.read.format("text").load(landing_dir, **_READ_OPTIONS)
    return coalesce_small_files(_with_file_metadata(text_df, path_pattern))


def watch_landing(
    spark: SparkSession,
    landing_dir: str,
    path_pattern: str = UPLOAD_PATH_PATTERN,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Return the streaming equivalent of `read_landing`, which reads each new file once."""
    reader = spark.readStream.format("text").option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files that are a week older than the newest it has seen.
    text_df = reader.option("maxFileAge", "36500d").load(landing_dir, **_READ_OPTIONS)
    return _with_file_metadata(text_df, path_pattern)


def warn_of_unknown_captures(stored_events: DataFrame) -> None:
    """Warn if events lack a capture id, since logs with different clocks get segmented as one."""
    if not stored_events.where(f"capture_id = {UNKNOWN_CAPTURE}").isEmpty():
        logger.warning(
            "some paths name no capture and are read as one log; check the path pattern"
        )


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce partitions by input size; by default a task gets only a few dozen small files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return df.coalesce(min(max(num_cores, total_bytes // _BYTES_PER_TASK), 2**31 - 1))


def _with_file_metadata(text_df: DataFrame, path_pattern: str) -> DataFrame:
    def build_id_expr(group: int, default: str | int) -> str:
        extract_exprs = (
            f"try_cast(regexp_extract(_metadata.file_path, {literal(pattern)}, {group}) AS bigint)"
            for pattern in (_FILE_NAME_IDS_PATTERN, path_pattern)
            if re.compile(pattern).groups >= group
        )
        return f"coalesce({', '.join(extract_exprs)}, {default})"

    return text_df.selectExpr(
        f"{build_id_expr(2, 'xxhash64(_metadata.file_path)')} AS file_id",
        f"{build_id_expr(1, UNKNOWN_CAPTURE)} AS capture_id",
        "_metadata.file_path",
        "value AS file_text",
    )
