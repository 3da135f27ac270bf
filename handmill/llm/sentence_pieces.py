"""Encode documents as SentencePiece ids and decode them, without a shuffle.

The model is broadcast and is about the size of its vocabulary file.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from handmill.llm.blocks import block_udf, list_offsets
from handmill.llm.documents import with_struct_fields
from handmill.llm.unigram import UnigramModel
from handmill.shipping import ship_package

_ENCODED_SCHEMA = (
    "piece_ids array<int>, n_pieces bigint, n_byte_pieces bigint, round_trip boolean"
)


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode `text`, adding `piece_ids`, `n_pieces`, `n_byte_pieces` and `round_trip`.

    `round_trip` is true if the ids decode to the original text. A null or empty text has no pieces.
    Ties between segmentations are broken by the longest final piece. Long texts are not truncated,
    duplicate rows are preserved, and an empty DataFrame returns no rows. Other columns are
    preserved, including nulls, unless an added column has the same name.
    """
    spark = docs.sparkSession
    encode_block = partial(_encode_block, spark.sparkContext.broadcast(model))
    return with_struct_fields(
        docs, block_udf(spark, encode_block, _ENCODED_SCHEMA)("text")
    )


def decode_pieces(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode `piece_ids` into a `text` column.

    Null lists, null ids and control pieces produce no text. Out-of-vocabulary ids raise an error.
    All rows and other columns are preserved; an existing `text` column is overwritten.
    """
    ship_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(id_lists)

    return df.withColumn("text", decode("piece_ids"))


def _encode_block(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    id_lists = model.value.encode(texts)
    offsets = list_offsets(id_lists)
    byte_piece_indices = np.flatnonzero(
        np.isin(id_lists.flatten().to_numpy(), model.value.byte_ids)
    )
    fields = {
        "piece_ids": id_lists,
        "n_pieces": np.diff(offsets),
        "n_byte_pieces": np.diff(np.searchsorted(byte_piece_indices, offsets)),
        "round_trip": pc.equal(model.value.decode(id_lists), texts),
    }
    return pa.record_batch(fields).to_struct_array()
