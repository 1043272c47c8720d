"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into words (pre-tokens). Each block of documents is dictionary-encoded as its
   distinct words plus the word index at each document position.
2. The distinct words of all blocks are hash-partitioned, and each is encoded to token ids once.
3. The ids are joined back to the blocks, without shuffling the blocks, and put in document order.

A frequent word is therefore shuffled once per block instead of once per occurrence. Each block
sends one compressed value per task, since a row per word would be several times the text's size.
"""

import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    iter_chunk_slices,
    iter_text_chunks,
    release_memory,
    iter_slices_by_size,
)
from cartilha.llm.ragged import Ragged
from cartilha.llm.vocabulary import Vocabulary, merge_word
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import IntermediateTables

BLOCK_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    packed: bool = False,
) -> DataFrame:
    """Tokenise each input row into ``doc_id`` and token ``ids``, without special tokens.

    If ``packed`` is set, also add ``packed_ids`` with the ids as little-endian 32-bit integers,
    the format that training jobs read.

    Null or empty text yields no ids. Texts and words are never truncated, and ties in merge rank
    are resolved leftmost first. Null and duplicate document ids are preserved, other columns are
    ignored, and empty input yields no rows. Each task holds one block of about ``block_bytes`` of
    text in memory, or the distinct words of one shuffle partition.
    """
    spark = docs_df.sparkSession
    id_type = docs_df.select("doc_id").dtypes[0][1]
    intermediates = IntermediateTables(spark)
    buckets = get_shuffle_partitions(spark)
    # Materialise the blocks because a recomputed task may produce different block boundaries.
    blocks_df = intermediates.store_bucketed(
        docs_df.select("doc_id", "text").mapInArrow(
            partial(
                _build_blocks,
                pattern=vocabulary.pattern,
                buckets=buckets,
                block_bytes=block_bytes,
            ),
            f"block string, doc_ids array<{id_type}>, positions binary, dealt binary, "
            "words array<binary>",
        ),
        buckets,
        "block",
    )
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    encoded_words_df = (
        blocks_df.select("block", F.posexplode("words").alias("bucket", "words"))
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_encode_words, ranks=ranks), "block string, bucket long, ids binary"
        )
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "ids")))["ids"].alias("ids")
        )
    )
    joined_df = blocks_df.drop("words").join(encoded_words_df.hint("merge"), "block")
    output_schema = f"doc_id {id_type}, ids array<int>" + (
        ", packed_ids binary" if packed else ""
    )
    return joined_df.mapInArrow(
        partial(_reassemble_documents, packed=packed), output_schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the ``ids`` column with ``decoded``.

    Each row's distinct ids are broadcast-joined to the token table, which is bounded in size, so
    the row and its tokens stay together without a shuffle. A null or empty list yields empty bytes.
    Null or out-of-vocabulary ids decode to the replacement character U+FFFD.
    """
    columns = {
        "token_id": list(vocabulary.ranks.values()),
        "token": list(vocabulary.ranks),
    }
    tokens_df = encoded_df.sparkSession.createDataFrame(
        pa.table(columns), "token_id int, token binary"
    )
    row_struct = F.struct("*").withField("decoded", F.lit(b"")).dropFields("ids")
    nested_df = encoded_df.select(
        row_struct.alias("row"), F.col("ids").cast("array<int>")
    )
    distinct_ids = F.posexplode_outer(F.array_distinct("ids")).alias(
        "position", "token_id"
    )
    is_first_token = F.coalesce(F.col("position") == 0, F.lit(True))
    payload_cols = [
        F.when(is_first_token, F.col(name)).alias(name) for name in nested_df.columns
    ]
    joined_df = nested_df.select("*", distinct_ids).join(
        F.broadcast(tokens_df), "token_id", "left"
    )
    decoded_df = joined_df.select(*payload_cols, "token_id", "token").mapInArrow(
        _concat_tokens, nested_df.select("row", "row.decoded").schema.toNullable()
    )
    return decoded_df.withColumn(
        "row", F.col("row").withField("decoded", decoded_df.decoded)
    ).select("row.*")


def _build_blocks(
    batches: Batches, pattern: str, buckets: int, block_bytes: int
) -> Batches:
    """Yield one row per block with each text's word indices and the hash-bucketed distinct words."""
    pretokenise = regex.compile(pattern).findall
    for batch in batches:
        doc_ids = batch.column(0)
        texts = batch.column(1).fill_null("")
        for row_slice in iter_chunk_slices(texts, block_bytes):
            words, word_indices = _index_words(texts[row_slice], pretokenise)
            bucket_ids = (
                np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
            )
            words_by_bucket = [[] for _ in range(buckets)]
            for bucket_id, word in zip(bucket_ids.tolist(), words):
                words_by_bucket[bucket_id].append(word)
            yield pa.record_batch(
                {
                    "block": [uuid.uuid4().hex],
                    "doc_ids": to_list_array(
                        doc_ids[row_slice], np.array([row_slice.stop - row_slice.start])
                    ),
                    "positions": [word_indices.pack()],
                    "dealt": [Ragged(np.array([len(words)]), bucket_ids).pack()],
                    "words": [
                        [
                            Ragged.of_buffers(bucket, np.uint8).pack()
                            for bucket in words_by_bucket
                        ]
                    ],
                }
            )
            del words, word_indices, words_by_bucket
            release_memory()


def _index_words(texts: pa.Array, pretokenise) -> tuple[list[bytes], Ragged]:
    """Return the distinct words by descending frequency, and each text as a list of word indices."""
    words_by_text = pa.chunked_array(
        pa.array(map(pretokenise, chunk.to_pylist()), pa.list_(pa.string()))
        for chunk in iter_text_chunks([texts])
    )
    dict_encoded = pc.list_flatten(words_by_text).dictionary_encode().combine_chunks()
    codes = dict_encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    words = dict_encoded.dictionary.take(frequency_order).cast(pa.binary()).to_pylist()
    word_indices = np.argsort(frequency_order).astype(np.uint32)[codes]
    return words, Ragged(pc.list_value_length(words_by_text).to_numpy(), word_indices)


def _encode_words(batches: Batches, ranks: Broadcast) -> Batches:
    """Encode the words of each (block, bucket) row to token ids, preserving word order."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for bucket_id, bucket_rows in groupby(rows, lambda row: row["bucket"]):
        cache = {}
        for row in bucket_rows:
            words = Ragged.unpack([row["words"]]).byte_strings()
            for word in words:
                if word not in cache:
                    cache[word] = array("I", merge_word(word, ranks.value)).tobytes()
            ids = Ragged.of_buffers([cache[word] for word in words], np.uint32).pack()
            yield pa.record_batch(
                {"block": [row["block"]], "bucket": [bucket_id], "ids": [ids]}
            )


def _reassemble_documents(batches: Batches, packed: bool) -> Batches:
    """Expand word indices into token id sequences, one chunk of documents at a time."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        word_indices, bucket_ids = (
            Ragged.unpack([block[name].as_py()]) for name in ("positions", "dealt")
        )
        encoded_words = Ragged.unpack(block["ids"].as_py())
        inverse_order = np.argsort(np.argsort(bucket_ids.values, kind="stable"))
        ids_by_word = to_list_array(
            encoded_words.values.astype(np.int32), encoded_words.sizes
        ).take(inverse_order)
        indices_by_doc = to_list_array(word_indices.values, word_indices.sizes)
        for row_slice in iter_slices_by_size(4 * word_indices.sizes):
            ids = ids_by_word.take(indices_by_doc[row_slice].flatten())
            sizes = np.diff(
                ids.offsets.to_numpy()[sizes_to_offsets(word_indices.sizes[row_slice])]
            )
            columns = {
                "doc_id": block["doc_ids"].values[row_slice],
                "ids": to_list_array(ids.values, sizes),
            }
            if packed:
                ids_by_doc = np.split(
                    ids.values.to_numpy().astype("<u4"), sizes.cumsum()[:-1]
                )
                columns["packed_ids"] = pa.array(
                    [token_ids.tobytes() for token_ids in ids_by_doc], pa.binary()
                )
            yield pa.record_batch(columns)


def _concat_tokens(batches: Batches) -> Batches:
    """Concatenate each row's tokens in ``ids`` order. Only its first token has the row payload."""
    pending = []
    for batch in batches:
        if len(row_starts := pc.indices_nonzero(batch["row"].is_valid())):
            last_start = row_starts[-1].as_py()
            yield from _decode_rows(pa.concat_batches([*pending, batch[:last_start]]))
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield from _decode_rows(pa.concat_batches(pending))


def _decode_rows(batch: pa.RecordBatch) -> Batches:
    rows = batch.filter(batch["row"].is_valid())
    distinct_ids = pc.unique(batch["token_id"])
    token_bytes = (
        batch["token"]
        .take(pc.index_in(distinct_ids, batch["token_id"]))
        .fill_null(_REPLACEMENT_BYTES)
    )
    sizes = rows["ids"].value_lengths().fill_null(0).to_numpy()
    for row_slice in iter_slices_by_size(4 * sizes):
        indices = pc.index_in(rows["ids"][row_slice].flatten(), distinct_ids)
        if indices.null_count:
            raise RuntimeError(
                "the join with the token table parted a row from its tokens"
            )
        decoded = pc.binary_join(
            to_list_array(token_bytes.take(indices), sizes[row_slice]), b""
        )
        yield pa.record_batch({"row": rows["row"][row_slice], "decoded": decoded})
