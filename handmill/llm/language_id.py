"""Identify the language of texts by their cross-entropy under per-language character models."""

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    exp,
    expr,
    lit,
    ln,
    median,
    percentile,
    sqrt,
    struct,
    transform,
    when,
)

from handmill.functions.columns import named_exprs
from handmill.llm.blocks import block_udf
from handmill.llm.character_grams import KneserNeyModel, extract_ngrams
from handmill.llm.documents import TEXT_HASH, unique_column_prefix, with_struct_fields
from handmill.llm.kneser_ney import (
    collect_models,
    count_ngrams,
    estimate_ngram_probabilities,
)
from handmill.llm.stored_models import StoredModels
from handmill.session import eager_shuffle_cleanup
from handmill.storage.scratch import materialize

UNDETERMINED = "und"

_HAS_LETTER = r"nvl(text RLIKE '\\p{L}', false)"
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
_SHARPNESS_CHOICES = tuple(2 ** (step / 2) for step in range(-8, 5))
# Beyond this length, entropy varies between texts because of topic rather than sampling noise.
_CONVERGENCE_CHARS = 200


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with parameters calibrated on held-out texts."""

    models: dict[str, KneserNeyModel] | StoredModels
    order: int
    # A language's softmax weight is exp(-sharpness * sqrt(characters) * cross-entropy).
    sharpness: float = 1.0
    usual_entropies: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy` and `rejected`, computed from `text` only.

        `lang_pred` is the language with the fewest bits per character, with ties broken by name.
        `score` is the probability that it is correct, given that the text is in a known language.
        `rejected` flags texts whose cross-entropy is too high for a reliable prediction. A text
        that is null or has no letters gets `und`, score 0 and null cross-entropy, and is rejected;
        the same applies to all texts if there are no trained models.

        Long texts are not truncated, duplicate rows are preserved, and empty input returns no rows.
        Other columns pass through, nulls included, unless their names collide with an added column.
        """
        fallback = struct(
            lit(UNDETERMINED).alias("lang_pred"),
            *named_exprs(score="0D", cross_entropy="double(NULL)", rejected="true"),
        )
        if not self.models:
            return with_struct_fields(docs, fallback)
        temp_col = f"{unique_column_prefix(docs)}_fit"
        scored_df, scores = self._fit(docs, temp_col)
        # Higher-order function lambdas can't call a UDF; bind its result via a one-element array.
        prediction = transform(array(scores), self._verdict)[0]
        result = when(expr(_HAS_LETTER), prediction).otherwise(fallback)
        return with_struct_fields(scored_df, result).drop(temp_col)

    def calibrated(
        self, held_out_df: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        """Calibrate scores on texts labelled by `lang`, rejecting about `rejection_rate` of them.

        Return the identifier unchanged if fewer than 20 texts are in known languages.
        """
        if not self.models:
            return self
        label_index = array_position(lit(list(self.models)), col("lang")).cast("int")
        scored_df, scores = self._fit(
            held_out_df.where(label_index > 0), unique_column_prefix(held_out_df)
        )
        calibration_df = materialize(scored_df.select("lang", scores.alias("fit")))
        if calibration_df.count() < _MIN_CALIBRATION_TEXTS:
            return self
        scores = col("fit")
        label_entropy = element_at(scores["entropies"], label_index)
        # Rounding limits the number of distinct values that the exact percentiles have to count.
        medians = (
            calibration_df.groupBy("lang")
            .agg(median(F.round(label_entropy, 3)))
            .collect()
        )
        centred = replace(self, usual_entropies=dict(medians))
        margin = sqrt(scores["characters"]) * (
            label_entropy - array_min(scores["entropies"])
        )
        max_excess, *log_losses = calibration_df.agg(
            percentile(
                F.round(centred._excess(scores, label_index), 2), 1 - rejection_rate
            ),
            *(
                F.round(
                    avg(candidate * margin + ln(_relative_weight(scores, candidate))), 4
                )
                for candidate in _SHARPNESS_CHOICES
            ),
        ).first()
        sharpness = _SHARPNESS_CHOICES[log_losses.index(min(log_losses))]
        return replace(centred, sharpness=sharpness, max_excess=max_excess)

    def _fit(self, docs: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Return a DataFrame and a struct column with `characters` and per-model `entropies`.

        Stored models add the struct to the DataFrame as `temp_col`.
        """
        if isinstance(self.models, StoredModels):
            return self.models.with_fits(docs, temp_col), col(temp_col)
        spark = docs.sparkSession
        models = spark.sparkContext.broadcast(list(self.models.values()))
        result_type = "struct<characters: bigint, entropies: array<double>>"
        return docs, block_udf(
            spark, partial(_score_block, models, self.order), result_type
        )("text")

    def _verdict(self, scores: Column) -> Column:
        min_entropy = array_min(scores["entropies"])
        best_index = array_position(scores["entropies"], min_entropy).cast("int")
        return struct(
            element_at(lit(list(self.models)), best_index).alias("lang_pred"),
            (1 / _relative_weight(scores, self.sharpness)).alias("score"),
            min_entropy.alias("cross_entropy"),
            (self._excess(scores, best_index) > self.max_excess).alias("rejected"),
        )

    def _excess(self, scores: Column, lang_index: Column) -> Column:
        """Return a text's excess entropy over a language's median, normalised for text length."""
        medians = lit(
            [self.usual_entropies.get(name, math.inf) for name in self.models]
        )
        excess = element_at(scores["entropies"], lang_index) - element_at(
            medians, lang_index
        )
        return excess / sqrt(1 / scores["characters"] + 1 / _CONVERGENCE_CHARS)


def fit_language_identifier(
    train_df: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train on the full `text` of every row that has a `lang` and a letter, including duplicates.

    N-grams are counted once. A 10% split, chosen by hash so that duplicates stay together,
    calibrates models trained on the rest; the final models then use all counts. No n-gram is
    pruned. Up to `max_grams` in total are collected and broadcast, at most 24 bytes each; larger
    models stay distributed and score via joins, which is slower but equivalent up to rounding.
    """
    texts = train_df.where(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "lang", f"pmod({TEXT_HASH}, {_CALIBRATION_FOLDS}) = 0 AS calibrates", "text"
    )
    with eager_shuffle_cleanup(train_df.sparkSession):
        counts = materialize(count_ngrams(texts, order))
        initial_models = _fit_full_models(
            counts.where("NOT calibrates"), order, max_grams
        )
        uncalibrated = LanguageIdentifier(initial_models, order)
        calibrated = uncalibrated.calibrated(texts.where("calibrates"), rejection_rate)
        return replace(calibrated, models=_fit_full_models(counts, order, max_grams))


def _fit_full_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, KneserNeyModel] | StoredModels:
    probabilities = materialize(estimate_ngram_probabilities(counts, order))
    if probabilities.count() <= max_grams:
        return collect_models(probabilities)
    languages = sorted(
        row.lang for row in probabilities.select("lang").distinct().collect()
    )
    return StoredModels(probabilities, languages, order)


def _relative_weight(scores: Column, sharpness: float) -> Column:
    """Return the softmax denominator, scaled so that the best language has weight 1."""
    scale = sharpness * sqrt(scores["characters"])
    min_entropy = array_min(scores["entropies"])
    return aggregate(
        scores["entropies"],
        lit(0.0),
        lambda acc, x: acc + exp(scale * (min_entropy - x)),
    )


def _score_block(models: Broadcast, order: int, texts: pa.Array) -> pa.StructArray:
    ngrams = extract_ngrams(texts.to_pylist(), order)
    entropies = np.column_stack(
        [model.cross_entropies(ngrams) for model in models.value]
    )
    offsets = np.arange(0, entropies.size + 1, len(models.value))
    return pa.StructArray.from_arrays(
        [np.diff(ngrams.offsets), pa.ListArray.from_arrays(offsets, entropies.ravel())],
        ["characters", "entropies"],
    )
