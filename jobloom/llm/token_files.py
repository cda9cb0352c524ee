"""Store a tokenised corpus as Arrow IPC files with zero-copy random access to training sequences.

Token ids are concatenated in ``doc_id`` order and split into fixed-length sequences. Every record
batch except the last in a file holds the same number of sequences, so a sequence's location can be
computed from its index. Each sequence is one row:

- ``ids``: a fixed-size list of unsigned token ids, 16-bit if the vocabulary fits;
- ``mask``: a fixed-size list of booleans, false for the zero padding in a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

The manifest is written last and lists the files in order. Unlisted files are orphans from failed tasks.
"""

import json
import math
import os
import uuid
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from jobloom.llm.arrays import Ragged
from jobloom.llm.chunk_memo import encode_chunks
from jobloom.llm.columns import as_unicode, limit_arrow_batch_size
from jobloom.sources import storage
from jobloom.sources.file_tasks import locate

MANIFEST = "manifest.json"
BATCH_TOKENS = 1 << 20
# Maximum number of files a process keeps open for random access.
OPEN_FILES = 128

# Non-ASCII whitespace (including one that only older Unicode versions count), and the last two UTF-8 bytes of each.
_WIDE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]
_SPACE_TAILS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]


@dataclass(frozen=True)
class BatchLayout:
    """The dimensions and token id dtype of the record batches."""

    sequence_length: int
    batch_sequences: int
    id_type: str

    def batch(
        self, ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        """Build a record batch of padded sequences from token ids, document ids and document end offsets."""
        length = self.sequence_length
        padded = np.zeros(math.ceil(len(ids) / length) * length, self.id_type)
        padded[: len(ids)] = ids
        list_offsets = pa.array(
            np.searchsorted(doc_ends, np.arange(0, len(padded) + 1, length), "right"),
            pa.int32(),
        )
        return pa.record_batch(
            {
                "ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), length
                ),
                "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
                "doc_ends": pa.ListArray.from_arrays(
                    list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
                ),
            }
        )

    def pack(
        self, documents: Iterator[tuple[pa.Array, Ragged]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack the documents' token ids into consecutive record batches."""
        capacity = self.sequence_length * self.batch_sequences
        ids = np.empty(0, self.id_type)
        doc_ids = pa.array([], pa.int64())
        doc_ends = np.empty(0, np.int64)
        for new_doc_ids, new_tokens in documents:
            doc_ends = np.concatenate([doc_ends, len(ids) + new_tokens.offsets[1:]])
            ids = np.concatenate([ids, new_tokens.values.astype(self.id_type)])
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(ids) >= capacity:
                n_complete = np.searchsorted(doc_ends, capacity, "right")
                yield self.batch(
                    ids[:capacity], doc_ids[:n_complete], doc_ends[:n_complete]
                )
                ids = ids[capacity:]
                doc_ids = doc_ids[n_complete:]
                doc_ends = doc_ends[n_complete:] - capacity
        if len(ids):
            yield self.batch(ids, doc_ids, doc_ends)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokeniser, which never merges a word with trailing whitespace."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_plain = all(
        len(token["content"].split()) == 1
        and token["content"] == token["content"].strip()
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.items()
        >= {("type", "ByteLevel"), ("use_regex", True), ("add_prefix_space", False)}
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and added_tokens_are_plain
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a non-whitespace character."""
    mask = np.zeros(len(data), bool)
    mask[2:] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    non_ascii = np.flatnonzero(mask[2:] & (data[1:-1] >= 0x80))
    mask[non_ascii + 2] = ~np.isin(
        data[non_ascii].astype(np.int32) << 8 | data[non_ascii + 1], _SPACE_TAILS
    )
    return mask


def _write_file(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    """Write a task's batches, if any, to a file unique to this attempt and yield its manifest entry."""
    if (first_batch := next(batches, None)) is None:
        return
    entry = {"name": f"tokens-{uuid.uuid4().hex}.arrow", "sequences": 0, "tokens": 0}
    file_system, path = locate(folder)
    file_system.create_dir(path)
    sink = file_system.open_output_stream(f"{path}/{entry['name']}")
    with sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["sequences"] += len(batch)
            entry["tokens"] += batch["mask"].values.true_count
    yield entry


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    special_tokens_as_text: bool = False,
) -> None:
    """Tokenise each full text, append ``end_id``, and write one file per ``doc_id`` range partition.

    No other special token is added. With ``special_tokens_as_text``, special token strings in the input are encoded
    as ordinary text. Raises ``FileExistsError`` if the folder already has a manifest.

    Each row is one document, and other columns are ignored. A null or empty text produces only ``end_id``. Ties on
    ``doc_id`` are broken by text hash, and null ids sort last. An empty input produces a manifest with no files.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    max_id = max(end_id, *driver_tokenizer.get_vocab().values())
    layout = BatchLayout(
        sequence_length,
        max(BATCH_TOKENS // sequence_length, 1),
        "<u2" if max_id < 1 << 16 else "<u4",
    )
    split_on_words = _splits_at_word_boundaries(driver_tokenizer)
    # Workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    broadcast_state = spark.sparkContext.broadcast((driver_tokenizer, {}))

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, Ragged]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, cache = broadcast_state.value
        tokenizer.encode_special_tokens = special_tokens_as_text

        def tokenize(chunks: list[str]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            return [array("i", encoding.ids).tobytes() for encoding in encodings]

        texts = Ragged.of_texts(batch["text"])
        ids = encode_chunks(
            texts, _word_ends(texts.values) & split_on_words, cache, tokenize
        )
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
        return batch["doc_id"], Ragged(
            ids_with_eos, ids.offsets + np.arange(len(ids.offsets))
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _write_file(layout.pack(map(encode_batch, batches)), folder):
            yield pa.RecordBatch.from_pylist([entry])

    limit_arrow_batch_size(spark)
    # Break ties on the input partition id so that duplicate rows can also be spread across files.
    tiebreakers = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = asc_nulls_last("doc_id"), *tiebreakers
    df = documents.select(col("doc_id").cast("bigint"), "text").withColumns(tiebreakers)
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", as_unicode("text"))
    )
    files = sorted_df.mapInArrow(
        write_partition, "name string, sequences bigint, tokens bigint"
    ).collect()
    manifest = {
        "layout": asdict(layout),
        "end_id": end_id,
        "files": [file.asDict() for file in files],
    }
    storage.write_text_file(
        spark, f"{folder}/{MANIFEST}", json.dumps(manifest, indent=1)
    )


def _open_ipc_reader(uri: str) -> pa.ipc.RecordBatchFileReader:
    file_system, path = locate(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    )


@lru_cache(OPEN_FILES)
def _get_cached_reader(uri: str, process: int) -> pa.ipc.RecordBatchFileReader:
    """Return a cached reader, safe because files are immutable. Keying on ``process`` gives forks their own readers."""
    return _open_ipc_reader(uri)


def _read_document_batches(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    reader = _open_ipc_reader(uri)
    buffer = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        doc_ends = Ragged.of_lists(batch["doc_ends"])
        offsets = np.append(
            0,
            len(buffer) + doc_ends.rows * batch["ids"].type.list_size + doc_ends.values,
        )
        buffer = np.concatenate(
            [
                buffer,
                batch["ids"].flatten().to_numpy()[: batch["mask"].flatten().true_count],
            ]
        )
        ids = Ragged(buffer.view(np.uint8), offsets * buffer.itemsize).to_texts(
            pa.binary()
        )
        columns = {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(columns | {"ids": ids})
        start = start + offsets[-1]
        buffer = buffer[offsets[-1] :]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset excluding padding), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = storage.qualify_path(spark, folder)
    files = json.loads(storage.read_text_file(spark, f"{folder}/{MANIFEST}"))["files"]
    token_offsets = list(accumulate((file["tokens"] for file in files), initial=0))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_document_batches(
                f"{folder}/{files[file_index]['name']}", token_offsets[file_index]
            )

    file_indices = spark.range(len(files), numPartitions=max(len(files), 1))
    return file_indices.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenSequenceDataset:
    """Random access to stored sequences without Spark. Local files are memory-mapped."""

    def __init__(self, folder: str):
        self._folder = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
        file_system, path = locate(f"{self._folder}/{MANIFEST}")
        with file_system.open_input_stream(path) as stream:
            manifest = json.load(stream)
        self.layout = BatchLayout(**manifest["layout"])
        self._files = manifest["files"]
        self._starts = list(
            accumulate((file["sequences"] for file in self._files), initial=0)
        )

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as zero-copy views."""
        number = range(len(self))[number]
        file_index = bisect_right(self._starts, number) - 1
        batch_index, row = divmod(
            number - self._starts[file_index], self.layout.batch_sequences
        )
        batch = _get_cached_reader(
            f"{self._folder}/{self._files[file_index]['name']}", os.getpid()
        ).get_batch(batch_index)
        return (
            batch["ids"][row].values.to_numpy(zero_copy_only=True),
            batch["mask"][row].values,
        )
