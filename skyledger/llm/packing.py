"""Pack tokenized documents into as few training sequences as possible.

``chunk_documents`` tokenizes and splits documents, ``pack_chunks`` assigns each chunk a sequence
and offset, and ``assemble_sequences`` concatenates the token ids. Spark computes a histogram of
chunk lengths, ``packing_plan`` turns it into slots, and each chunk is joined to its slot by its
length and its rank among chunks of that length.

Null text is treated as empty and produces only the end token. Rows with a null ``doc_id`` and
duplicate rows are packed like any other document. Chunks of equal length are ranked by ``doc_id``
and ``piece``. Empty input produces an empty result.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, parent_indices
from skyledger.llm.numbering import number_rows
from skyledger.llm.packing_plan import Slot, plan_slots
from skyledger.llm.tasks import Batches, map_batches, slice_batches
from skyledger.llm.token_ids import ID_BYTES, shared_encoder

CAPACITY = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full.
    ``ids`` holds little-endian unsigned 32-bit integers. Extra input columns are ignored. The
    default tokenizer is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(
            _chunk_batches, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, given ``doc_id, piece, length``.

    Other columns are preserved. The size of the broadcast plan depends only on ``capacity``.
    """
    order_by = [F.col("row.doc_id"), F.col("row.piece")]
    keyed = chunks.select(F.struct("*").alias("row"), "length")
    ranked = number_rows(keyed, F.col("length"), order_by, "rank")
    plan = plan_slots(dict(ranked.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Slot._fields)).T
    slots = chunks.sparkSession.createDataFrame(pa.table(list(columns), Slot._fields))
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return packed chunks with ``ids_crc32`` instead of ``ids`` to avoid shuffling tokens."""
    chunks = chunk_documents(docs, tokenizer_file, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _chunk_batches(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in slice_batches(batches, "text"):
        ids, offsets = shared_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        end = (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        start = np.maximum(end - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(end - start) * ID_BYTES),
            pa.py_buffer(ids),
        ]
        chunk_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": chunk_tokens.cast(pa.binary()),
            }
        )
