"""Remove every repeated passage from a corpus using a distributed, bucketed suffix sort.

A global sort of all suffixes would shuffle many times the size of the corpus. Instead:

1. Tasks assign runs of adjacent suffixes to q-gram buckets (`window_runs`), and Spark counts each
   bucket. Most runs are in singleton buckets and need no further processing.
2. Identical runs are counted and deduplicated by a 128-bit hash, so each is sorted only once.
3. Buckets that still contain distinct runs are joined with their bytes. Any bucket too large for
   one task is split repeatedly by longer q-grams, up to the full window.
4. Tasks sort the suffixes in their buckets by bucket-pointer refinement (`suffix_sort`).

Word-level repeats use the same search, with each word replaced by a code (`word_codes`).
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from handmill.functions.columns import named_exprs
from handmill.llm.blocks import block_udf, small_arrow_batches
from handmill.llm.documents import (
    DOCUMENT_KEY,
    TEXT_HASH,
    join_and_deduplicate,
    join_document_results,
)
from handmill.llm.suffix_sort import GRAM_BYTES
from handmill.llm.window_runs import (
    RUN_FIELDS,
    TextEncoder,
    cut_into_runs,
    find_repeats,
)
from handmill.llm.word_codes import CODE_BYTES, encode_words, locate_words
from handmill.operators.salting import with_group_totals
from handmill.session import eager_shuffle_cleanup, get_shuffle_partitions
from handmill.shipping import ship_package
from handmill.storage.scratch import materialize, materialize_and_clean_up

MIN_BYTES = 400
MIN_WORDS = 51
MAX_BUCKET_RUNS = 500

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_NARROWING_FACTOR = 16


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
    min_words: int | None = None,
) -> DataFrame:
    """Add `removed_spans`, `kept_bytes` and `kept_text` to each row.

    Texts are read as UTF-8. A byte is removed if it is part of a substring of `min_bytes` bytes
    that also occurs elsewhere, in the same text or another. All occurrences are removed, so a
    duplicate row loses its entire text unless it is shorter than `min_bytes`. Spans (`start`,
    `stop`, as zero-based byte offsets) are maximal. `kept_text` retains characters that a span only
    partly covers, so it is valid UTF-8. A null text has no spans and no bytes, and stays null.

    If `min_words` is set, repeated sequences of that many words are also removed, regardless of
    their byte length. Words are split on any whitespace and compared by a 64-bit hash.

    Texts of any length are searched in full, and `doc_id` may be null or non-unique. An empty
    DataFrame returns no rows. Other columns are preserved unless an added column has the same name.

    `max_bucket_runs` limits how many runs a task sorts at once and does not affect the result.
    """
    spans = find_repeated_spans(docs, min_bytes, max_bucket_runs)
    if min_words is not None:
        all_spans = spans.unionByName(
            find_repeated_words(docs, min_words, max_bucket_runs)
        )
        spans = _merge_spans(
            all_spans.selectExpr(*DOCUMENT_KEY, "inline(removed_spans)")
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            spans = materialize(spans)
    char_aligned_spans = f"""transform(removed_spans, span -> named_struct(
        'start', {_nearest_char_boundary("span.start", "+")},
        'stop', {_nearest_char_boundary("span.stop", "-")}))"""
    return (
        join_document_results(docs, spans)
        .withColumn("removed_spans", expr("nvl(removed_spans, array())"))
        .withColumn("kept_bytes", expr(_remove_spans("removed_spans")))
        .withColumn(
            "kept_text",
            expr(f"nvl2(text, string({_remove_spans(char_aligned_spans)}), NULL)"),
        )
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Return sorted `removed_spans` for each document with repeats, keyed by `DOCUMENT_KEY`."""
    if min_bytes < 2 * GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * GRAM_BYTES}")
    return _materialize_search(
        _prepare_texts(docs, min_bytes), None, min_bytes, max_bucket_runs
    )


def find_repeated_words(
    docs: DataFrame, min_words: int, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Like `find_repeated_spans`, but return byte spans of repeated `min_words`-word sequences."""
    spark = docs.sparkSession
    texts = _prepare_texts(docs, 2 * min_words - 1)
    text_col = expr("string(bytes)")
    code_spans = _search_words(texts, min_words, max_bucket_runs)
    locate_udf = block_udf(
        spark, locate_words, "array<struct<start: bigint, stop: bigint>>"
    )
    return join_and_deduplicate(texts, code_spans).select(
        *DOCUMENT_KEY, locate_udf(text_col, "removed_spans").alias("removed_spans")
    )


def count_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Like `find_repeated_words`, but return the spans' word count as `n_repeated_words`."""
    code_spans = _search_words(
        _prepare_texts(docs, 2 * min_words - 1), min_words, max_bucket_runs
    )
    total_bytes = (
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.stop - span.start)"
    )
    return code_spans.selectExpr(
        *DOCUMENT_KEY, f"{total_bytes} DIV {CODE_BYTES} AS n_repeated_words"
    )


def _search_words(texts: DataFrame, min_words: int, max_bucket_runs: int) -> DataFrame:
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    return _materialize_search(
        texts, encode_words, min_words * CODE_BYTES, max_bucket_runs, CODE_BYTES
    )


def _prepare_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    return docs.where(f"octet_length(text) >= {min_bytes}").selectExpr(
        "doc_id", f"{TEXT_HASH} AS text_hash", "binary(text) AS bytes"
    )


def _materialize_search(
    texts: DataFrame,
    spell: TextEncoder | None,
    min_bytes: int,
    max_bucket_runs: int,
    step: int = 1,
) -> DataFrame:
    spark = texts.sparkSession
    ship_package(spark)
    search = partial(_search_spans, texts, spell, min_bytes, max_bucket_runs, step)
    with eager_shuffle_cleanup(spark), small_arrow_batches(spark):
        return materialize_and_clean_up(spark, search)


def _search_spans(
    texts: DataFrame,
    spell: TextEncoder | None,
    min_bytes: int,
    max_bucket_runs: int,
    step: int,
) -> DataFrame:
    """Find repeated spans in each text's `bytes`, after encoding them with `spell` if given.

    Only suffixes that start at a multiple of `step` bytes are considered.
    """
    key_schema = texts.select(*DOCUMENT_KEY).schema.toDDL()
    width = 1 << ((2 * min_bytes // 3).bit_length() - 1)
    # Encoding in a separate UDF before splitting would need a second Python worker per task.
    runs = texts.mapInArrow(
        partial(cut_into_runs, min_bytes, width, step, spell=spell),
        ", ".join([key_schema, *(f"{name} bigint" for name in RUN_FIELDS)]),
    )
    duplicate_spans, candidates = _deduplicate_runs(
        materialize(_filter_shared_buckets(materialize(runs)))
    )
    candidates = materialize(_with_run_bytes(candidates, texts, spell))

    span_dfs = [duplicate_spans]
    candidate_dfs = [candidates]
    while not (
        oversized := candidates.where(f"bucket_runs > {max_bucket_runs}")
    ).isEmpty():
        width = max(width // (_NARROWING_FACTOR * step), step)
        duplicate_spans, candidates = _deduplicate_runs(
            materialize(_refine_buckets(oversized, min_bytes, width, step))
        )
        candidates = materialize(candidates)
        span_dfs.append(duplicate_spans)
        candidate_dfs.append(candidates)

    find_bucket_repeats = partial(find_repeats, min_bytes, step)
    suffix_sort_spans = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .where(f"bucket_runs <= {max_bucket_runs}")
        .select(*_POSITION_KEY, "bucket", "bytes")
        .repartition(get_shuffle_partitions(texts.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_bucket_repeats, f"{key_schema}, start bigint, stop bigint")
    )
    return _merge_spans(reduce(DataFrame.unionByName, span_dfs, suffix_sort_spans))


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    shared = with_group_totals(
        runs, ["bucket"], _POSITION_KEY, "found > 1", found=("sum", "copies")
    )
    return shared.drop("found")


def _deduplicate_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate runs, and the distinct runs in buckets that need sorting.

    A bucket needs sorting if it has a non-duplicated run and at least one other run; `bucket_runs`
    is its size. `runs` is read twice, so it should be materialized.
    """
    position = f"struct({', '.join(_POSITION_KEY)})"
    run_counts = materialize(
        with_group_totals(
            runs,
            ["bucket", "digest"],
            _POSITION_KEY,
            found=("sum", "copies"),
            first=("min", position),
        ).selectExpr(
            "* EXCEPT (first, copies, digest)", f"{position} <=> first AS is_first"
        )
    )
    candidates = with_group_totals(
        run_counts.where("is_first").drop("is_first", "stop").distinct(),
        ["bucket"],
        _POSITION_KEY,
        "bucket_runs > 1 AND rarest = 1",
        bucket_runs=("sum", "1"),
        rarest=("min", "found"),
    )
    return run_counts.where("found > 1").select(
        *_POSITION_KEY, "stop"
    ), candidates.drop("found", "rarest")


def _with_run_bytes(
    runs: DataFrame, texts: DataFrame, spell: TextEncoder | None
) -> DataFrame:
    """Add each run's bytes, grouping runs before the join to avoid copying the text per run."""
    run_fields = ", ".join(name for name in runs.columns if name not in DOCUMENT_KEY)
    runs_by_doc = runs.groupBy(*DOCUMENT_KEY).agg(
        *named_exprs(runs=f"collect_list(struct({run_fields}))")
    )
    joined = join_and_deduplicate(texts, runs_by_doc)
    if spell:
        joined = joined.withColumn(
            "bytes", block_udf(texts.sparkSession, spell, "binary")("bytes")
        )
    exploded = joined.selectExpr(*DOCUMENT_KEY, "bytes", "inline(runs)")
    return exploded.withColumn("bytes", expr("substring(bytes, start + 1, size)"))


def _refine_buckets(
    runs: DataFrame, min_bytes: int, width: int, step: int
) -> DataFrame:
    """Split runs into bands of `width` positions, and rebucket each by the bytes its windows share.

    Identical windows have the same offset from their anchor, so they fall into the same band.
    """
    last_lead = f"lead - (size - {min_bytes})"
    bands = runs.selectExpr(
        "*", f"explode(sequence(({last_lead}) DIV {width}, lead DIV {width})) AS band"
    ).selectExpr(
        "*",
        f"lead - least(lead, band * {width} + {width - step}) AS skipped",
        f"greatest({last_lead}, band * {width}) - ({last_lead}) AS dropped",
    )
    shared_bytes = (
        f"substring(bytes, lead - band * {width} + 1, {min_bytes - width + step})"
    )
    return bands.selectExpr(
        *DOCUMENT_KEY,
        "start + skipped AS start",
        "start + size - dropped AS stop",
        "lead - skipped AS lead",
        "size - skipped - dropped AS size",
        "1L AS copies",
        f"xxhash64(bucket, band, {shared_bytes}) AS bucket",
        "substring(bytes, skipped + 1, size - skipped - dropped) AS bytes",
    ).withColumn("digest", xxhash64("bytes"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return one row per document."""
    window_spec = f"PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.distinct()
        .selectExpr("*", f"if(start <= {prev_max_stop}, 0, 1) AS opens")
        .selectExpr(
            "*", f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS span"
        )
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(*named_exprs(start="min(start)", stop="max(stop)"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *named_exprs(removed_spans="sort_array(collect_list(struct(start, stop)))")
        )
    )


def _remove_spans(spans_expr: str) -> str:
    """Build SQL that removes spans from the bytes of `text`, exposed to `spans_expr` as `raw`."""
    gaps_expr = """zip_with(concat(array(0L), cuts.stop), concat(cuts.start, array(length(raw))),
        (after, until) -> string(substring(raw, after + 1, until - after)))"""
    # Each single-element transform binds a variable, so it is evaluated once rather than per span.
    kept_bytes_expr = (
        f"transform(array({spans_expr}), cuts -> binary(concat_ws('', {gaps_expr})))[0]"
    )
    return f"transform(array(binary(nvl(text, ''))), raw -> {kept_bytes_expr})[0]"


def _nearest_char_boundary(place: str, direction: str) -> str:
    """Build SQL that aligns offset `place` in `raw` to a UTF-8 boundary in the given direction."""
    when_clauses = " ".join(
        f"WHEN substring(raw, {place} {direction} {step} + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        f" THEN {step}"
        for step in range(3)
    )
    return f"{place} {direction} CASE {when_clauses} ELSE 3 END"
