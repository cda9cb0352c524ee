"""Find fingerprints that occur more than once in a corpus.

There is about one fingerprint per word, and a Spark row for each would be several times larger than
the word itself. Postings (a fingerprint and its owner) are therefore packed into compressed blocks,
which Spark shuffles into buckets of bounded size. If there are too many buckets to keep the blocks
large, the shuffle runs in multiple passes, as in a radix sort.

This is a prefilter: it has no false negatives, but hash collisions cause a few false positives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from jobloom.llm.arrays import Ragged, changes, mix

BUCKET_POSTINGS = 1_000_000
MAX_FAN_OUT = 1_024

# Fingerprints are truncated to the bit length of their count plus this many bits, for a collision rate of 1 in 4,096.
_SPARE_BITS = 12
_POSTING_DTYPE = np.dtype([("key", np.uint64), ("owner", np.int64)])
_PACKED_POSTINGS_SCHEMA = "bucket bigint, size bigint, postings binary"
# The lowest bit of a key marks a posting that is already known to repeat.
_RESOLVED_FLAG = np.uint64(1)


def fingerprints_to_tags(fingerprints: np.ndarray) -> np.ndarray:
    """Truncate fingerprints to the 31-bit tags used to report repeats."""
    return (fingerprints >> 33).astype(np.int32)


def _pack(postings: np.ndarray) -> bytes:
    """Compress postings with zstd, first grouping bytes of equal significance to improve the compression ratio."""
    return pa.compress(
        postings.view(np.uint8).reshape(len(postings), -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(blocks: pa.Table) -> np.ndarray:
    """Decompress postings in a deterministic order, independent of the order of the input blocks."""
    byte_planes = [
        np.frombuffer(
            pa.decompress(packed, size * _POSTING_DTYPE.itemsize, "zstd", asbytes=True),
            np.uint8,
        ).reshape(-1, size)
        for size, packed in sorted(
            zip(blocks["size"].to_pylist(), blocks["postings"].to_pylist())
        )
    ]
    return np.concatenate([plane.T.ravel() for plane in byte_planes]).view(
        _POSTING_DTYPE
    )


def _partition_hash_by_key(postings: np.ndarray) -> np.ndarray:
    """Route two postings per key to its bucket. Flag the rest as repeats in place and spread them evenly to avoid skew."""
    order = np.argsort(postings["key"])
    sorted_keys = postings["key"][order]
    postings["key"][order[2:][sorted_keys[2:] == sorted_keys[:-2]]] |= _RESOLVED_FLAG
    uniform_hashes = np.arange(len(postings), dtype=np.uint64) * np.uint64(
        (2**64 - 1) // max(len(postings), 1)
    )
    return np.where(postings["key"] & _RESOLVED_FLAG, uniform_hashes, postings["key"])


def _partition_hash_by_owner(postings: np.ndarray) -> np.ndarray:
    return mix(postings["owner"].astype(np.uint64))


@dataclass(frozen=True)
class _RadixShuffle:
    """Shuffles postings into buckets by partition hash (``address``), using one digit of the hash per pass."""

    address: Callable[[np.ndarray], np.ndarray]
    fan_out: int
    passes: int

    def send(
        self, postings: np.ndarray, bucket: int = 0, completed_passes: int = 0
    ) -> pa.Table:
        """Partition the postings in ``bucket`` after ``completed_passes`` into compressed blocks for the next pass."""
        scaled_hashes = (self.address(postings) >> 32) * self.fan_out ** (
            completed_passes + 1
        ) >> 32
        digits = (scaled_hashes % self.fan_out).astype(np.uint16)
        sizes = np.bincount(digits)
        used_digits = np.flatnonzero(sizes)
        partitions = np.split(
            postings[np.argsort(digits, kind="stable")], np.cumsum(sizes[used_digits])
        )[:-1]
        packed = pa.array(map(_pack, partitions), pa.binary())
        return pa.table(
            {
                "bucket": bucket * self.fan_out + used_digits,
                "size": sizes[used_digits],
                "postings": packed,
            }
        )

    def _forward(self, parcels: DataFrame, completed_passes: int) -> DataFrame:
        def split_bucket(group: pa.Table) -> pa.Table:
            return self.send(
                _unpack(group), group["bucket"][0].as_py(), completed_passes
            )

        salt = pmod(
            xxhash64("postings"), lit(self.fan_out ** (self.passes - completed_passes))
        )
        return (
            parcels.withColumn("portion", salt)
            .groupBy("bucket", "portion")
            .applyInArrow(split_bucket, _PACKED_POSTINGS_SCHEMA)
        )

    def receive(self, parcels: DataFrame) -> GroupedData:
        """Run the remaining shuffle passes on the blocks from the first pass, and group the result by bucket."""
        for completed_passes in range(1, self.passes):
            parcels = self._forward(parcels, completed_passes)
        return parcels.groupBy("bucket")


def _postings(
    batches: Iterator[pa.RecordBatch], fingerprint_fn: Callable[[Ragged], Ragged]
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        fingerprints = fingerprint_fn(Ragged.of_texts(batch["text"]))
        postings = np.empty(len(fingerprints.values), _POSTING_DTYPE)
        postings["key"], postings["owner"] = fingerprints.values, np.repeat(
            batch["owner"].to_numpy(), fingerprints.sizes
        )
        buffer.append(postings)
        if sum(map(len, buffer)) >= BUCKET_POSTINGS:
            postings, buffer = np.concatenate(buffer), []
            yield postings
    if buffer:
        yield np.concatenate(buffer)


def _filter_repeated_postings(postings: np.ndarray) -> np.ndarray:
    order = np.argsort(postings["key"])
    is_first = changes(postings["key"][order])
    is_repeated = (postings["key"] & _RESOLVED_FLAG).astype(bool)
    is_repeated[order[~(is_first & np.roll(is_first, -1))]] = True
    return postings[is_repeated]


def _tags_per_owner(parcels: pa.Table) -> pa.Table:
    postings = _unpack(parcels)
    postings = postings[np.argsort(postings["owner"])]
    starts = np.flatnonzero(changes(postings["owner"]))
    tags = Ragged(
        fingerprints_to_tags(postings["key"]), np.append(starts, len(postings))
    )
    return pa.table({"owner": postings["owner"][starts], "tags": tags.to_lists()})


def find_repeated_fingerprints(
    df: DataFrame, fingerprint_fn: Callable[[Ragged], Ragged], expected_count: int
) -> DataFrame:
    """Return each ``owner`` that has repeated fingerprints, with one entry in ``tags`` for each of them.

    ``df`` must have ``owner`` and ``text`` columns. ``fingerprint_fn`` returns uniformly distributed unsigned 64-bit
    hashes for a batch of texts, and ``expected_count`` estimates the total number of fingerprints.
    """
    n_buckets = max(math.ceil(expected_count / BUCKET_POSTINGS), 2)
    n_passes = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(n_buckets ** (1 / n_passes))
    key_shuffle = _RadixShuffle(_partition_hash_by_key, fan_out, n_passes)
    owner_shuffle = _RadixShuffle(_partition_hash_by_owner, fan_out, n_passes)
    unused_bits = 64 - min(max(expected_count.bit_length() + _SPARE_BITS, 32), 63)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _postings(batches, fingerprint_fn):
            postings["key"] = postings["key"] >> unused_bits << unused_bits
            yield from key_shuffle.send(postings).to_batches()

    def emit_repeated_postings(parcels: pa.Table) -> pa.Table:
        return owner_shuffle.send(_filter_repeated_postings(_unpack(parcels)))

    # Sort for determinism, so that a task retried after executor loss produces identical blocks.
    packed_postings = df.sortWithinPartitions("owner", "text").mapInArrow(
        emit_postings, _PACKED_POSTINGS_SCHEMA
    )
    repeated_postings = key_shuffle.receive(packed_postings).applyInArrow(
        emit_repeated_postings, _PACKED_POSTINGS_SCHEMA
    )
    return owner_shuffle.receive(repeated_postings).applyInArrow(
        _tags_per_owner, "owner bigint, tags array<int>"
    )
