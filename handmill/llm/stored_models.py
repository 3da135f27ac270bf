"""Score texts using joins against Kneser-Ney models that are too large to broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from handmill.functions.columns import named_exprs
from handmill.llm.character_grams import alphabet
from handmill.llm.documents import disable_broadcast
from handmill.llm.kneser_ney import count_ngrams
from handmill.operators.salting import salted_join
from handmill.session import eager_shuffle_cleanup
from handmill.storage.scratch import materialize, materialize_and_clean_up

_TEXT_KEY = "substring(unhex(sha2(nvl(text, ''), 256)), 1, 16)"


@dataclass(frozen=True)
class StoredModels:
    """Wraps `estimate_ngram_probabilities` output. Iterates over languages like a model dict."""

    shares: DataFrame
    languages: list[str]
    order: int

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def with_fits(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a struct `output_col` with each text's `characters` and per-language `entropies`."""
        spark = docs.sparkSession
        key = f"{output_col}_key"
        with eager_shuffle_cleanup(spark):
            scores = materialize_and_clean_up(spark, lambda: self._fits(docs)).toDF(
                key, output_col
            )
        return docs.join(
            disable_broadcast(scores), expr(f"{_TEXT_KEY} = {key}"), "left"
        ).drop(key)

    def _fits(self, docs: DataFrame) -> DataFrame:
        texts = docs.selectExpr(
            f"{_TEXT_KEY} AS text_key", "nvl(text, '') AS text"
        ).distinct()
        counts = materialize(count_ngrams(texts, self.order))
        surprisals = materialize(
            self._bits(materialize(counts.select("gram").distinct()))
        )
        means = ", ".join(
            f"sum(found * bits[{i}]) / sum(found)" for i, _ in enumerate(self)
        )
        return (
            salted_join(counts, disable_broadcast(surprisals), ["gram"], ["text_key"])
            .groupBy("text_key")
            .agg(
                *named_exprs(
                    fit=f"struct(sum(found) AS characters, array({means}) AS entropies)"
                )
            )
        )

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's surprisal (`bits`) per language, interpolating from unigrams up."""
        languages = explode(lit(self.languages)).alias("lang")
        uniform = lit(1 / len(np.unique(alphabet()))).alias("chance")
        probs = ngrams.sparkSession.range(1).select(
            languages, *named_exprs(gram="''"), uniform
        )
        for n in range(1, self.order + 1):
            level = self.shares.where(f"length(gram) = {n}")
            backoffs = level.groupBy("lang", "context").agg(
                *named_exprs(leftover="min(leftover)")
            )
            probs = (
                ngrams.selectExpr(f"right(gram, {n}) AS gram")
                .distinct()
                .selectExpr(
                    "*", f"left(gram, {n - 1}) AS context", "substr(gram, 2) AS tail"
                )
                .select("*", languages)
                .join(level.select("lang", "gram", "share"), ["lang", "gram"], "left")
                .join(backoffs, ["lang", "context"], "left")
                .join(probs.withColumnRenamed("gram", "tail"), ["lang", "tail"])
                .selectExpr(
                    "lang",
                    "gram",
                    "nvl(share, 0) + nvl(leftover, 1) * chance AS chance",
                )
            )
        bits_by_lang = (
            "sort_array(collect_list(struct(lang, -log2(chance) AS bits))).bits"
        )
        return probs.groupBy("gram").agg(*named_exprs(bits=bits_by_lang))
