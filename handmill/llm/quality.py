"""Reject documents that fail base rules or are multivariate outliers, using built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from handmill.functions.columns import named_exprs, only_if
from handmill.llm.chi_square import chi_square_quantile
from handmill.llm.documents import TEXT_HASH, disable_broadcast
from handmill.llm.robust_covariance import MinimumCovarianceDeterminant
from handmill.llm.text_statistics import compute_text_statistics
from handmill.session import eager_shuffle_cleanup
from handmill.storage.scratch import materialize

# Each statistic, transformed to be roughly normal, with a floor on its standard deviation. Most
# good documents have no symbols or duplicate lines, but a few should not make one an outlier.
_STATISTICS = (
    ("ln(word_chars / n_words)", 0.05),
    ("asin(sqrt(n_symbols / word_chars))", 0.03),
    ("asin(sqrt(n_non_letters / word_chars))", 0.05),
    ("asin(sqrt(n_capitals / word_chars))", 0.05),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.2),
    ("asin(sqrt(n_repeat_words / n_words))", 0.2),
)

# Keys of the reference groups a document can be compared with, from narrowest to the whole corpus.
_SCOPES = (
    "xxhash64(to_json(array(lang, source)))",
    "xxhash64(to_json(array(lang)))",
    "0L",
)

_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Fraction of each group used to fit its estimate; the rest may be outliers.
    support: float = 0.6
    # A (lang, source) group with fewer distinct documents falls back to a broader group's estimate.
    min_group_documents: int = 100
    # Expected rejection rate for normally distributed vectors. Real data has heavier tails.
    rejected_share: float = 1e-6


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `carry` columns, statistics, `base_failed`, `distance` and `kept`.

    `distance` is the Mahalanobis distance of the document's transformed statistics from the
    minimum covariance determinant estimate for its `lang` and `source`. Estimates are fitted on all
    documents that pass the base rules, counting each group of duplicates once. A small group falls
    back to the estimate for its language, then for the corpus; if that is also too small,
    `distance` is null and only the base rules apply. It is also null when the base rules fail.

    A null `lang` or `source` forms its own group, and a null or empty text fails the base rules.
    Duplicate rows get the same result, an empty DataFrame returns no rows, and output columns
    overwrite `carry` columns of the same name. Texts are read once and never shuffled.
    """
    estimator = MinimumCovarianceDeterminant(
        len(_STATISTICS), rules.support, rules.min_group_documents
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        features = materialize(_compute_features(docs, rules, carry))
        estimates = estimator.fit(materialize(_average_duplicate_vectors(features)))

    scored = features.withColumn("nearest", lit(None).cast("double"))
    for level in range(len(_SCOPES)):
        with_scope = scored.withColumn("scope", col("scopes")[level])
        scored = estimates.with_distance(with_scope, "left").select(
            *features.columns, *named_exprs(nearest="coalesce(nearest, distance)")
        )
    threshold = chi_square_quantile(1 - rules.rejected_share, len(_STATISTICS))
    output_columns = {
        **{name: col(name) for name in _OUTPUT_COLUMNS},
        "distance": expr("round(sqrt(nearest), 6)"),
        "kept": expr(f"NOT base_failed AND nvl(nearest, 0) <= {threshold}D"),
    }
    result = col("carried")
    for name, value in output_columns.items():
        result = result.withField(name, value)
    return scored.select(result.alias("result")).select("result.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`: unchanged, shuffled once, never persisted."""
    # Rows that match on both hashes get the same result, so the pair serves as the join key.
    key = expr(
        f"struct(xxhash64(doc_id, {_SCOPES[0]}) AS origin, {TEXT_HASH} AS text_hash)"
    )
    scored = evaluate_quality(
        docs.select("text", "lang", "source", key.alias("key")), rules, ["key"]
    )
    rejected_keys = materialize(scored.where("NOT kept").select("key").distinct())
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("document"))
    return keyed_docs.join(disable_broadcast(rejected_keys), "key", "left_anti").select(
        "document.*"
    )


def _compute_features(
    docs: DataFrame, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    scopes = f"array({', '.join(_SCOPES)})"
    texts = docs.select(
        struct(*carry).alias("carried"), *named_exprs(scopes=scopes), "text"
    )
    base_failed = (
        f"n_words < {max(rules.min_words, 1)}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    vector = ", ".join(
        f"{statistic} / {min_stddev}D" for statistic, min_stddev in _STATISTICS
    )
    return (
        compute_text_statistics(texts)
        .select("*", *named_exprs(base_failed=f"({base_failed})"))
        .select(
            "*", *named_exprs(vector=only_if("NOT base_failed", f"array({vector})"))
        )
    )


def _average_duplicate_vectors(features: DataFrame) -> DataFrame:
    """Return, per scope, the mean vector of each duplicate group within a language and source."""
    mean_exprs = ", ".join(f"avg(vector[{i}])" for i in range(len(_STATISTICS)))
    return (
        features.where("NOT base_failed")
        .groupBy("scopes", "family")
        .agg(*named_exprs(vector=f"array({mean_exprs})"))
        .selectExpr("explode(scopes) AS scope", "vector")
    )
