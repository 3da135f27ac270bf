"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from handmill.llm.inputs import DOCUMENT_SCHEMA

SYLLABLES = ("ta", "mi", "ko", "ren", "sul", "da", "ve", "lo", "pin", "ar", "es", "bu")
EDGE_CASE_TEXTS = (None, "", " \t\n\x0b\x0c\r", "x", "two words", "漢字 é 🙂 é\x00 ß")


def prose(seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random words grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        is_sentence_start = not parts or "." in parts[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(parts).rstrip()


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build documents with one language and source, numbered from 0 unless `doc_ids` is given."""
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or 0)
        for doc_id, text in zip(
            range(len(texts)) if doc_ids is None else doc_ids, texts
        )
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def add_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return docs_df.withColumns(
        {name: lit("theirs") for name in (*column_names, "_result", "a.b c")}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
