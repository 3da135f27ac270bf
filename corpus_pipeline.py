"""Preprocess a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns and update `n_chars` when the text changes. Handling of
null, empty and duplicate rows depends on each stage's operator. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from handmill.llm.documents import rewrite_texts
from handmill.llm.inputs import read_documents, get_tokenizer_path
from handmill.llm.jobs import PACKING_VOCABULARY, pseudonym_key
from handmill.llm.packing import pack_documents
from handmill.llm.pseudonyms import pseudonymise
from handmill.llm.quality import drop_low_quality
from handmill.llm.repeated_passages import remove_repeated_passages
from handmill.llm.simhash import drop_near_duplicates
from handmill.session import eager_shuffle_cleanup, start_session
from handmill.storage.scratch import materialize

MIN_PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of more than 50 words or at least 400 bytes.

    Shorter duplicates, such as licence lines, are kept. Rows are retained even if no text remains.
    """
    remove_passages = partial(remove_repeated_passages, min_words=MIN_PASSAGE_WORDS)
    return rewrite_texts(docs, remove_passages, "kept_text")


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII using the session's pseudonym key. All rows are retained."""
    return rewrite_texts(
        docs, lambda df: pseudonymise(df, pseudonym_key(spark)), "text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents; return segments with token IDs and their CRC32 checksum."""
    segments_df = pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY))
    return segments_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_pseudonyms", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `sf_dir`, materializing intermediate results to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with eager_shuffle_cleanup(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(start_session(), options.data).write.parquet(options.output)
