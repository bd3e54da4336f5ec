"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from threadlens.llm import bin_completion, key_blocks
from threadlens.llm.pretokens import Pretokenizer
from threadlens.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_slices,
    lengths_to_offsets,
    broadcast_with_code,
)
from threadlens.llm.word_memo import MEMO_SLICE_SIZE, WordMemo, split_at_boundaries
from threadlens.operators.joins import might_match
from threadlens.scratch import materialize

SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_DDL = "doc_id long, piece int, start long, length long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (token ids
    as little-endian uint32). A null or empty text produces one piece containing only `end_id`.
    Rows are processed independently, so null or duplicate ids pass through and empty input produces no rows.
    """
    return _tokenize_and_split(
        docs, tokenizer_path, end_id, capacity, np.ndarray.tobytes
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack documents without sending token ids through the packing tasks.

    Equivalent to `tokenize_into_pieces` followed by `pack_pieces`, including edge cases. Only lengths are packed.
    Token ids are stored compressed in the shared scratch directory and joined to their placements afterwards.
    """
    pieces = materialize(
        _tokenize_and_split(docs, tokenizer_path, end_id, capacity, key_blocks.pack),
        "token-pieces",
    )
    metadata = pieces.metadataColumn("_metadata")
    pieces = pieces.withColumns(
        {"file": xxhash64(metadata["file_name"]), "row": metadata["row_index"]}
    )
    placements = pack_pieces(pieces.drop("ids"), capacity)
    packed = (
        placements.hint("shuffle_hash")
        .join(pieces.select("file", "row", "ids"), ["file", "row"])
        .drop("file", "row")
    )

    def decompress_ids(batch: pa.RecordBatch) -> Columns:
        compressed = zip(batch["ids"].to_pylist(), batch["length"].to_pylist())
        return *batch.columns[:-1], [
            key_blocks.unpack(ids, length, _TOKEN_ID_DTYPE).tobytes()
            for ids, length in compressed
        ]

    return map_slices(
        packed,
        decompress_ids,
        f"{_PIECE_DDL}, sequence_id long, offset long, ids binary",
    )


def _tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    serialize: Callable[[np.ndarray], bytes],
) -> DataFrame:
    encoder = broadcast_with_code(docs.sparkSession, _CachedEncoder(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
        lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
        serialized_ids = list(
            map(serialize, np.split(ids, lengths_to_offsets(lengths)[1:-1]))
        )
        return (
            batch["doc_id"].take(row_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            serialized_ids,
        )

    return map_slices(
        select_ids_and_texts(docs),
        tokenize_batch,
        f"{_PIECE_DDL}, ids binary",
        MEMO_SLICE_SIZE,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 16_384,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Pieces are hash-partitioned into pools of about `pool_size`, so each pool reflects the corpus's length
    distribution. Pools are packed independently by bin completion, at a cost of at most one partially filled
    sequence per pool. The search stops when the packing is provably optimal or the `steps_per_piece` budget is
    exhausted; every piece is placed either way.

    Other columns pass through, but existing `sequence_id` and `offset` columns are replaced.
    Equal-length pieces are placed in id order, and duplicate rows are preserved.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_pools = max(1, math.ceil(pieces.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence_idx, offsets = _compute_placements(
            pool["length"].to_pylist(), capacity, steps_per_piece * max(len(pool), 1000)
        )
        sequence_ids = sequence_idx * num_pools + pool["sequence_id"][0].as_py()
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    pooled = _assign_pools(pieces, num_pools, pool_size)
    # Set the partition count explicitly because the rows are small but expensive to process.
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pooled.repartition(min(num_pools, shuffle_partitions), "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, its `ids`, and the `offsets` at which attention should reset.

    `packed` is the output of `pack_documents`, so only `doc_id` can be null and pieces never overlap. Other
    columns are ignored, and empty input produces no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        concatenated_ids.alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_pools(pieces: DataFrame, num_pools: int, pool_size: int) -> DataFrame:
    """Assign each materialized piece to a pool, identified by the pool's first `sequence_id`.

    Assignment hashes the ids, so it is independent of input partitioning. Only pools skewed by null or duplicate
    ids are redistributed, using each row's file name and row index, which are stable across task retries.
    """
    metadata = pieces.metadataColumn("_metadata")
    position_hash = xxhash64(metadata["file_name"], metadata["row_index"])
    pooled = pieces.withColumns(
        {
            "sequence_id": pmod(xxhash64("doc_id", "piece"), lit(num_pools)),
            "offset": position_hash,
        }
    )
    skewed_pools = (
        pooled.groupBy("sequence_id")
        .count()
        .filter(col("count") > 2 * pool_size)
        .select("sequence_id")
    )
    pool_id = when(col("_crowded"), pmod("offset", lit(num_pools))).otherwise(
        col("sequence_id")
    )
    return (
        might_match(skewed_pools, pooled, "_crowded")
        .withColumn("sequence_id", pool_id)
        .drop("offset", "_crowded")
    )


def _compute_placements(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and its offset within that sequence."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    rows_by_length = defaultdict(list)
    for row_idx in reversed(range(len(lengths))):
        rows_by_length[lengths[row_idx]].append(row_idx)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_idx, sizes in enumerate(
        bin_completion.pack_bins(lengths, capacity, max_steps)
    ):
        offset = 0
        for size in sizes:
            row_idx = rows_by_length[size].pop()
            sequences[row_idx], offsets[row_idx] = sequence_idx, offset
            offset += size
    return sequences, offsets


class _CachedEncoder:
    """A byte-level BPE encoder backed by the tokenizers library that caches the token ids of each distinct word."""

    def __init__(self, path: str):
        self._pretokenizer = Pretokenizer(path)
        self._memo = WordMemo(pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        parts, offsets = split_at_boundaries(texts, self._pretokenizer.seams)
        ids_by_part = self._memo.values(parts, self._encode_part)
        return ids_by_part.values.to_numpy(), ids_by_part.offsets.to_numpy()[offsets]

    def _encode_part(self, part: str) -> list[int]:
        ids = []
        model = self._pretokenizer.tokenizer.model
        for word in self._pretokenizer.split(part):
            ids += (
                [word]
                if isinstance(word, int)
                else [token.id for token in model.tokenize(word)]
            )
        return ids
