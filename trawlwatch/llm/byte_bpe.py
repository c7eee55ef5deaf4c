"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes."""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, col

from trawlwatch.llm.batches import flatten_bytes, iter_text_slices
from trawlwatch.llm.columns import sanitize_text
from trawlwatch.llm.pretokenize import Splitter
from trawlwatch.runtime import add_library_to_worker_path

CACHED_PIECES = 2**19
MAX_CACHED_PIECE_LENGTH = 64


def encode_texts(
    documents: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``offsets`` (each token's start byte).

    ``ranks_path`` is a local file with a base64 token and its rank on each line. No special tokens
    are added or recognised. ``round_trip`` also decodes the ids into a binary ``decoded`` column in
    the same pass. Null and empty texts produce no tokens, duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    add_library_to_worker_path(documents.sparkSession)
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(ranks_broadcast.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, offsets = codec.encode(batch["text"][row_slice])
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": ids,
                    "offsets": offsets,
                }
                if round_trip:
                    columns["decoded"] = codec.decode(ids)
                yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, offsets array<int>"
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(
        encode_partition, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes. An out-of-vocabulary id raises an error, since it indicates the wrong ranks file.
    """
    add_library_to_worker_path(encoded_df.sparkSession)
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_cached_codec(ranks_broadcast.value).decode(ids)

    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>")
    return encoded_df.withColumn("decoded", decode(ids))


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap keeps this O(n log n), so very long words do not cause quadratic run time.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # The token starting at byte i ends at ends[i], which is 0 once it merges into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class _PieceCache(dict):
    """Cache of token ids per piece, packed as 32-bit integers. Cleared when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        packed = array("i", merge_pairs(piece, self.ranks)).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from the contents of a ranks file."""

    def __init__(self, ranks_file: bytes):
        lines = filter(None, map(bytes.split, ranks_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.token_sizes = np.diff(flatten_bytes(self.tokens)[1])
        self.merged = _PieceCache(ranks)
        self.splitter = Splitter()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and their starting byte offsets for each text."""
        data, text_bounds = flatten_bytes(texts)
        piece_bounds = self.splitter.piece_bounds(data, text_bounds)
        pieces = _to_binary_array(data, piece_bounds).dictionary_encode()
        encoded = list(map(self.merged.__getitem__, pieces.dictionary.to_numpy(False)))
        packed, packed_bounds = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        ids = packed.view(np.int32)
        id_bounds = (
            packed_bounds[np.searchsorted(piece_bounds, text_bounds)] // ids.itemsize
        )
        sizes = self.token_sizes[ids]
        offsets = (
            np.cumsum(sizes) - sizes - np.repeat(text_bounds[:-1], np.diff(id_bounds))
        )
        return (
            pa.ListArray.from_arrays(id_bounds, ids),
            pa.ListArray.from_arrays(id_bounds, offsets.astype(np.int32)),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is missing from the vocabulary")
        data, token_bounds = flatten_bytes(tokens)
        id_bounds = ids.offsets.to_numpy()
        return _to_binary_array(data, token_bounds[id_bounds - id_bounds[0]]).cast(
            pa.binary()
        )


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@lru_cache(maxsize=1)
def _get_cached_codec(ranks_file: bytes) -> Codec:
    """Return the worker's cached codec, so its piece cache is reused across tasks."""
    return Codec(ranks_file)
