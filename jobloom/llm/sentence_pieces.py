"""Encode text as SentencePiece token ids using streaming Viterbi, and decode the ids back to text.

Every segmentation has a boundary between two characters that are never adjacent in any piece. Batches are
split at those boundaries with vectorised operations, and only chunks missing from the worker's cache are segmented.
"""

from array import array
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from jobloom.llm.arrays import Ragged, sizes_to_offsets
from jobloom.llm.chunk_memo import encode_chunks
from jobloom.llm.columns import as_unicode, make_arrow_udf, unused_column_name
from jobloom.llm.viterbi import Segmenter

# SentencePiece represents a space with this character.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class PieceCodec:
    """Encoder and decoder for a BPE or unigram SentencePiece model with byte fallback and no normalisation.

    A unigram model produces the highest-scoring segmentation. A BPE model produces the same ids as the SentencePiece
    library, with one exception that makes encoding lossless: a literal ``SPACE_MARK`` in the input is encoded as
    bytes, whereas the library would convert it to a space.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._ids = {}
        self._byte_ids = {}
        self._spellings = []
        for piece_id in range(len(model)):
            piece, piece_bytes = (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " "),
                b"",
            )
            if model.is_byte(piece_id):
                piece_bytes = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                self._byte_ids[piece_bytes[0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes, self._ids[piece] = piece.encode(), piece_id
            self._spellings.append(piece_bytes)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._merges = not _is_unigram(model)
        probe = "\N{FULLWIDTH LATIN CAPITAL LETTER A}  b\n"
        self._prefix, preserved_probe, _ = (
            model.normalize(probe).replace(SPACE_MARK, " ").partition(probe)
        )
        if not preserved_probe or len(self._byte_ids) < 256:
            raise ValueError(
                f"{model_file} normalises text or has no byte fallback, so its texts cannot be restored"
            )

    def _cuttable(self) -> np.ndarray:
        """Return a mask over all byte pairs that marks safe split points: character boundaries that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in set(
            chain.from_iterable(pairwise(piece.encode()) for piece in self._ids)
        ):
            can_split[pair] = False
        return can_split.ravel()

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        is_bpe = self._merges
        can_split = self._cuttable()
        has_prefix = bool(self._prefix)
        packed_ids = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in (self._ids | self._byte_ids).items()
        }
        # Workers reuse broadcast values across tasks, so the empty dict serves as a per-worker cache.
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self._scores, packed_ids, {})
        )

        def encode_batch(texts: pa.Array) -> pa.Array:
            scores, ids, worker_state = broadcast_model.value
            if not worker_state:
                worker_state.update(segmenter=Segmenter(scores, is_bpe), memo={})
            segment = worker_state["segmenter"].pieces

            def tokenize_chunks(chunks: list[str]) -> list[bytes]:
                return [
                    b"".join(
                        [
                            ids.get(piece) or b"".join(map(ids.get, piece.encode()))
                            for piece in segment(chunk)
                        ]
                    )
                    for chunk in chunks
                ]

            text_bytes = Ragged.of_texts(texts)
            needs_prefix = has_prefix & (text_bytes.sizes > 0)
            data = np.insert(
                text_bytes.values, text_bytes.offsets[:-1][needs_prefix], ord(" ")
            )
            text_bytes = Ragged(
                data, text_bytes.offsets + sizes_to_offsets(needs_prefix)
            )
            byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
            return encode_chunks(
                text_bytes, can_split[byte_pairs], worker_state["memo"], tokenize_chunks
            ).to_lists()

        return encode_batch

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        id_to_bytes = pa.array([*self._spellings, b""], pa.large_binary())
        has_prefix = bool(self._prefix)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            piece_ids = np.minimum(
                id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
                len(id_to_bytes) - 1,
            )
            data, piece_offsets = Ragged.of_texts(id_to_bytes.take(piece_ids))
            text_bytes = Ragged(
                data,
                piece_offsets[
                    sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )
            prefix_offsets = text_bytes.offsets[:-1][text_bytes.sizes > 0]
            prefix_offsets = prefix_offsets[
                has_prefix & (data[prefix_offsets] == ord(" "))
            ]
            return text_bytes.without(prefix_offsets, prefix_offsets + 1).to_texts(
                pa.binary()
            )

        return decode_batch

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of piece ids. Null or empty text produces an empty array."""
        return make_arrow_udf(self._encoder(), "array<int>")(as_unicode(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. A null array is treated as empty.

        Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return make_valid_utf8(
            make_arrow_udf(self._decoder(), "binary")(ids).cast("string")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of ``ids`` and an ``exact`` match flag."""
        encode, decode = self._encoder(), self._decoder()

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decode(ids), texts.cast(pa.binary()))], ["ids", "exact"]
            )

        return make_arrow_udf(round_trip_batch, "ids array<int>, exact boolean")(
            as_unicode(text)
        )


def encode_and_verify(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Encode the full ``text``, adding ``piece_ids``, ``n_pieces`` and ``round_trips`` (whether decoding restores it).

    Existing columns with those names are replaced. All rows are preserved regardless of id, along with their other
    columns. Null text is treated as empty and produces no piece ids.
    """
    temp_col = unused_column_name(documents, "encoded")
    ids = col(temp_col)["ids"]
    is_exact = col(temp_col)["exact"]
    output_cols = {
        "piece_ids": ids,
        "n_pieces": size(ids).cast("bigint"),
        "round_trips": is_exact,
    }
    return (
        documents.withColumn(temp_col, codec.round_trip("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )
