"""Jobs that run each operator on the full corpus in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import named_exprs
from handmill.llm.documents import join_document_results
from handmill.llm.inputs import read_documents, get_tokenizer_path
from handmill.llm.language_id import fit_language_identifier
from handmill.llm.packing import pack_documents
from handmill.llm.pseudonyms import pseudonymise
from handmill.llm.quality import evaluate_quality
from handmill.llm.repeated_passages import (
    count_repeated_words,
    remove_repeated_passages,
)
from handmill.llm.sentence_pieces import encode_pieces
from handmill.llm.simhash import group_near_duplicates
from handmill.llm.token_counts import (
    SpanEncoder,
    count_section_tokens,
    with_sentence_sections,
)
from handmill.llm.unigram import UnigramModel

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.handmill.pseudonymSecret"
_DEMO_KEY = "a public key, for trials only"


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _DEMO_KEY).encode()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics, distance from its group, and keep/drop decision."""
    return evaluate_quality(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the 25% `held_out` split."""
    docs = read_documents(spark, data_dir).select(
        "*", *named_exprs(held_out="crc32(string(doc_id)) % 4 <=> 2")
    )
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated-passage statistics and a hash of its deduplicated text.

    Repeats of at least 400 bytes are removed. Many passages of over 50 words are shorter than that,
    so `n_repeated_words` counts the words in all such duplicated passages, removed or not.
    """
    docs = read_documents(spark, data_dir)
    return join_document_results(
        remove_repeated_passages(docs), count_repeated_words(docs)
    ).select(
        "doc_id",
        *named_exprs(
            n_bytes="bigint(nvl(octet_length(text), 0))",
            n_removed="aggregate(removed_spans, 0L, (sum, span) -> sum + span.stop - span.start)",
            n_spans="bigint(size(removed_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
            n_repeated_words="nvl(n_repeated_words, 0)",
        ),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    model = UnigramModel.from_file(get_tokenizer_path(PIECE_MODEL))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, model).drop("text")


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    encoder = SpanEncoder(get_tokenizer_path(COUNTING_VOCABULARY))
    docs = with_sentence_sections(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return count_section_tokens(docs, encoder).drop("text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir), get_tokenizer_path(PACKING_VOCABULARY)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
