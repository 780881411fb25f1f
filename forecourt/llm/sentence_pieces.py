"""Encode text as SentencePiece ids and decode ids back to text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from forecourt.llm.batches import Ragged, slice_batches
from forecourt.llm.corpus import cache_per_worker, select_texts
from forecourt.llm.piece_model import SPACE_MARK, PieceModel
from forecourt.llm.viterbi import segment_words
from forecourt.llm.word_cache import WordCache

_DECODED_ROWS = 256


class PieceCodec:
    """Batch encoder and decoder. The SentencePiece library is used only for text normalization."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._prefix = SPACE_MARK if self._normalize("a").startswith(SPACE_MARK) else ""
        self._words = WordCache(lambda words: segment_words(words.to_pylist(), model))

    def encode(self, texts: pa.Array) -> Ragged:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = Ragged.from_binary(
            pa.array(map(self._normalize, raw_texts), pa.large_binary())
        )
        marker = SPACE_MARK.encode()
        padded = np.pad(normalized.values, len(marker))
        is_marker = (
            (padded[:-2] == marker[0])
            & (padded[1:-1] == marker[1])
            & (padded[2:] == marker[2])
        )
        is_word_start = (is_marker[len(marker) :] & ~is_marker[: -len(marker)])[
            : len(normalized.values)
        ]
        ids, offsets = self._words.encode(normalized, is_word_start)
        return Ragged(ids.view(np.int32), offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        surfaces = self._model.surfaces
        in_vocabulary = (ids.values >= 0) & (ids.values < len(surfaces.lengths))
        piece_bytes = surfaces.take(
            np.where(in_vocabulary, ids.values, self._model.unknown_id)
        )
        escaped_texts = (
            row.tobytes().decode(errors="replace")
            for row in piece_bytes.joined(ids.offsets).rows()
        )
        texts = [
            text.removeprefix(self._prefix).replace(SPACE_MARK, " ")
            for text in escaped_texts
        ]
        return pa.array(texts, pa.string())


def encode_pieces(
    documents: DataFrame, model: PieceModel, check: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_pieces`` and ``ids``.

    If ``check`` is set, the ids are also decoded and ``round_trip`` reports whether the result
    matches the input. It is false if the model's normalization changes the text or the text
    contains U+2581, which SentencePiece treats as a space.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are encoded normally,
    and empty input produces empty output. Segmentation takes linear time for texts and words of any
    length, with ties broken in favor of the longer final piece. Other columns are ignored.
    """
    get_codec = cache_per_worker(documents.sparkSession, lambda: PieceCodec(model))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in slice_batches(batches):
            ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_pieces": ids.lengths,
                "ids": ids.to_lists(),
            }
            if check:
                columns["round_trip"] = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_pieces long, ids array<int>" + ", round_trip boolean" * check
    )
    return select_texts(documents).mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` and return its ``doc_id`` and ``text``.

    Null arrays, null ids and control ids decode to an empty string. Out-of-vocabulary ids decode to
    the model's unknown piece, and invalid UTF-8 bytes to U+FFFD. Other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for offset in range(0, batch.num_rows, _DECODED_ROWS):
                chunk = batch.slice(offset, _DECODED_ROWS)
                texts = codec.decode(Ragged.from_lists(chunk["ids"]))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    ids = array_compact("ids").cast("array<long>").alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
