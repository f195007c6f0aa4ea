"""Text encoding with a cache of distinct chunks, to avoid tokenizing the same chunk repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.common.arrays import list_array

ID_LIST = pa.list_(pa.int32())
ENTRIES = pa.schema({"chunk": pa.string(), "ids": ID_LIST})

_SEGMENT_BATCH_SIZE = 8192
_MAX_FRAGMENTS = 256


def split_chunks(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> pa.ListArray:
    """Split each text of a `byte_view` into chunks before each of ``split_points``, without copying the bytes."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1,
        pa.py_buffer(chunk_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    return list_array(chunks, np.searchsorted(chunk_offsets, offsets))


class ChunkCache:
    """Cache of token ids by chunk, holding ``initial_entries`` plus up to ``spare_bytes`` of ``segment`` results.

    When that budget is exceeded, all added entries are evicted. This bounds memory and adapts to corpus drift.
    """

    def __init__(
        self,
        segment: Callable[[pa.Array], pa.ListArray],
        initial_entries: pa.Table | None = None,
        spare_bytes: int = 48 << 20,
    ):
        self._segment = segment
        self._given = self._entries = (
            ENTRIES.empty_table() if initial_entries is None else initial_entries
        )
        self._max_bytes = self._given.nbytes + spare_bytes

    def encode(self, chunked_texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, concatenated in chunk order."""
        chunks = chunked_texts.values.dictionary_encode()
        ids_per_chunk = self._ids_of(chunks.dictionary).take(chunks.indices)
        # Arrow's allocator would otherwise retain the freed hash tables, which are several times the size of the texts.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(chunked_texts.offsets), ids_per_chunk.values
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._entries["chunk"], value_set=distinct_chunks)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        new_entries = self._segmented(distinct_chunks.take(misses))
        ids = pa.chunked_array(
            self._entries["ids"].filter(match_indices.is_valid()).chunks
            + new_entries["ids"].chunks,
            ID_LIST,
        )

        entries = pa.concat_tables([self._entries, new_entries])
        entries = (
            entries.combine_chunks()
            if entries["chunk"].num_chunks > _MAX_FRAGMENTS
            else entries
        )
        self._entries = entries if entries.nbytes <= self._max_bytes else self._given
        return ids.combine_chunks().take(np.argsort(np.concatenate([hits, misses])))

    def _segmented(self, chunks: pa.Array) -> pa.Table:
        batches = [
            chunks.slice(start, _SEGMENT_BATCH_SIZE)
            for start in range(0, len(chunks), _SEGMENT_BATCH_SIZE)
        ]
        ids = pa.chunked_array([self._segment(batch) for batch in batches], ID_LIST)
        return pa.table([chunks, ids.combine_chunks()], schema=ENTRIES)
