"""Batch tokenisation with a cache of distinct text chunks.

Splitting a text at guaranteed token boundaries does not change its token ids. The resulting chunks
are mostly single words, so the cache hit rate is high.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import Ragged

# The cache is cleared at the chunk count limit (about 100 MB). Chunks over the length limit are not cached.
MAX_CACHED_CHUNKS = 690_000
MAX_CACHED_CHUNK_CHARS = 32

ID_TYPE = np.dtype("<i4")


def encode_chunks(
    texts: Ragged,
    split_mask: np.ndarray,
    cache: dict[str, bytes],
    encode: Callable[[list[str]], list[bytes]],
) -> Ragged:
    """Return the token ids of each text, splitting it into chunks before each byte marked in ``split_mask``.

    ``encode`` receives the chunks missing from ``cache`` and returns each chunk's ids as packed ``ID_TYPE`` bytes.
    """
    split_mask = np.append(split_mask, True)
    split_mask[texts.offsets] = True
    boundaries = np.flatnonzero(split_mask)
    chunks = (
        Ragged(texts.values, boundaries).to_texts(pa.large_string()).dictionary_encode()
    )
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    cached_ids = pa.array(list(map(cache.get, distinct_chunks)), pa.large_binary())
    miss_indices = np.flatnonzero(cached_ids.is_null().to_numpy(zero_copy_only=False))
    new_chunks = distinct_chunks[miss_indices].tolist()
    new_ids = encode(new_chunks)
    if len(cache) + len(new_chunks) > MAX_CACHED_CHUNKS:
        cache.clear()
    cache.update(
        entry
        for entry in zip(new_chunks, new_ids)
        if len(entry[0]) <= MAX_CACHED_CHUNK_CHARS
    )
    source_indices = np.arange(len(cached_ids))
    source_indices[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))
    all_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, pa.large_binary())])
    packed = Ragged.of_texts(all_ids.take(source_indices[chunks.indices.to_numpy()]))
    text_starts = packed.offsets[np.searchsorted(boundaries, texts.offsets)]
    return Ragged(packed.values.view(ID_TYPE), text_starts // ID_TYPE.itemsize)
