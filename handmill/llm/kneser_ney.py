"""Estimate an interpolated Kneser-Ney character model for each language of a corpus."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from handmill.functions.columns import named_exprs
from handmill.llm.blocks import block_slices
from handmill.llm.character_grams import (
    HashArray,
    KneserNeyModel,
    alphabet,
    extract_ngrams,
)
from handmill.shipping import ship_package
from handmill.storage.scratch import materialize

_COUNT_BLOCK_BYTES = 4 << 20


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (`found`) of each `gram` in `text`, grouped by all other columns."""
    ship_package(texts.sparkSession)
    labels = texts.drop("text")
    counts = texts.mapInArrow(
        partial(_count_ngrams_in_blocks, order),
        f"{labels.schema.toDDL()}, gram string, found bigint",
    )
    return counts.groupBy(*labels.columns, "gram").agg(*named_exprs(found="sum(found)"))


def estimate_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, KneserNeyModel]:
    """Estimate a model per `lang`, pruned to the `max_grams` highest-weight n-grams overall."""
    return collect_models(estimate_ngram_probabilities(counts, order, max_grams))


def estimate_ngram_probabilities(
    counts: DataFrame, order: int, max_grams: int | None = None
) -> DataFrame:
    """Estimate probabilities and backoff weights for each `lang` and `gram` of any length.

    `share` is the discounted probability, and `leftover` is the backoff weight of the `context`.
    If `max_grams` is set, only that many of the highest-weight n-grams are kept. The pruned
    probability mass goes to the lower-order context, so every distribution still sums to one.
    """
    weights = materialize(_weights(counts, order))

    # Window partitions stay small: a context has at most one continuation per letter.
    context_window = "OVER (PARTITION BY lang, context)"
    discounted_sum = (
        f"sum(weight) {context_window} - discount * count(*) {context_window}"
    )
    ngrams = weights.selectExpr("*", "left(gram, size - 1) AS context").selectExpr(
        "*", f"sum(weight) {context_window} AS total"
    )
    if max_grams is not None:
        ngrams = ngrams.orderBy(desc("weight"), "size", "gram", "lang").limit(max_grams)
    return ngrams.join(
        broadcast(_compute_discounts(weights)), ["lang", "size"]
    ).selectExpr(
        "lang",
        "gram",
        "context",
        "(weight - discount) / total AS share",
        f"1 - ({discounted_sum}) / total AS leftover",
    )


def collect_models(probabilities: DataFrame) -> dict[str, KneserNeyModel]:
    """Collect `estimate_ngram_probabilities` output into one model per `lang`, sorted by name."""
    table = probabilities.toArrow()
    alphabet_size = len(np.unique(alphabet()))
    models = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.field("lang") == language)
        models[language] = KneserNeyModel(
            HashArray.of(
                lang_table["gram"].to_pylist(), lang_table["share"].to_numpy()
            ),
            HashArray.of(
                lang_table["context"].to_pylist(), lang_table["leftover"].to_numpy()
            ),
            alphabet_size,
        )
    return models


def _weights(counts: DataFrame, order: int) -> DataFrame:
    """Weight highest-order n-grams by raw count and lower-order ones by continuation count.

    The continuation count is the number of distinct characters that precede the n-gram.
    """
    extension_counts = (
        counts.selectExpr("*", f"explode(sequence(1, {order})) AS size")
        .groupBy("lang", "size", *named_exprs(extension="right(gram, size + 1)"))
        .agg(*named_exprs(found="sum(found)"))
    )
    return extension_counts.groupBy(
        "lang", "size", *named_exprs(gram="right(extension, size)")
    ).agg(*named_exprs(weight=f"sum(if(size = {order}, found, 1))"))


def _compute_discounts(weights: DataFrame) -> DataFrame:
    """Compute the `discount` for each language and n-gram length."""
    # Add-one smoothing of n1 and n2 keeps the discount between 0 and 1 when no n-gram is rare.
    n1, n2 = (f"(count_if(weight = {count}) + 1)" for count in (1, 2))
    return weights.groupBy("lang", "size").agg(
        *named_exprs(discount=f"{n1} / ({n1} + 2 * {n2})")
    )


def _count_ngrams_in_blocks(
    order: int, texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        label_cols = batch.drop_columns("text").schema.names
        for row_slice in block_slices(batch["text"], _COUNT_BLOCK_BYTES):
            by_label = pa.table(batch[row_slice]).group_by(
                label_cols, use_threads=False
            )
            groups = by_label.aggregate([("text", "list")])
            for group_index, group_texts in enumerate(groups["text_list"]):
                ngrams = extract_ngrams(group_texts.as_py(), order)
                counts = (
                    groups.select(label_cols)
                    .take(np.full(len(ngrams.distinct), group_index))
                    .append_column(
                        "gram", pa.array(ngrams.distinct.view(f"U{order}").ravel())
                    )
                    .append_column("found", pa.array(np.bincount(ngrams.rows)))
                )
                yield from counts.to_batches()
