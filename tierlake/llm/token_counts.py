"""Exact SentencePiece token counts, using chunked encoding to keep encoder inputs small.

Long texts are encoded in overlapping chunks. Tokenisation near a chunk's edges can differ from that of
the full text, so adjacent chunks are spliced inside their overlap, at a shared token boundary that is
provably stable: no vocabulary piece contains the bigram spanning it. No merge can cross such a
boundary, so the text on one side cannot affect the tokens on the other.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tierlake.llm.batches import map_chunks, select_utf8_texts

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Every common normalisation rule modifies this string.
_NORMALISATION_PROBE = (
    "A  b\t\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\xe9\xa0 "
)


def count_tokens(
    docs: DataFrame, model_file: str, chunk_chars: int = 8_192, overlap_chars: int = 64
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens`, `n_chunks` and `n_widenings` for each input row.

    BOS and EOS tokens are excluded, so an empty text has zero tokens. Duplicate rows and null ids are preserved.
    An overlap with no stable shared boundary is doubled until it contains one or reaches the end of the
    text. If the model normalises its input, stability cannot be proven and texts are encoded without chunking.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps must hold at least one character")
    model = Path(model_file).read_bytes()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model, *describe_pieces(model))
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counter = None
        for batch in batches:
            counter = counter or ChunkedTokenCounter(
                *broadcast_model.value, chunk_chars, overlap_chars
            )
            texts = batch["text"].to_pylist()
            counts = (counter.count(text.decode(errors="replace")) for text in texts)
            yield [batch["doc_id"], [len(text) for text in texts], *zip(*counts)]

    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    return map_chunks(select_utf8_texts(docs), process_partition, schema)


def describe_pieces(model: bytes) -> tuple[np.ndarray, frozenset[str]]:
    """Return the character length of each token id and the set of character bigrams found in vocabulary pieces."""
    encoder = SentencePieceProcessor(model_proto=model)
    widths, bigrams = [], set()
    for token_id in range(encoder.vocab_size()):
        piece = encoder.id_to_piece(token_id)
        if encoder.is_byte(token_id):
            # Count a byte-fallback character once, at its leading UTF-8 byte.
            widths.append(int(piece[1:-1], 16) & 0xC0 != 0x80)
        else:
            widths.append(len(piece))
            bigrams.update(map("".join, pairwise(piece)))
    return np.array(widths, np.int64), frozenset(bigrams)


class ChunkedTokenCounter:
    """Per-task token counter that encodes long texts in overlapping chunks."""

    def __init__(
        self,
        model: bytes,
        widths: np.ndarray,
        bigrams: frozenset[str],
        chunk_chars: int,
        overlap_chars: int,
    ):
        self._encoder = SentencePieceProcessor(model_proto=model)
        self._widths = widths
        self._joinable = bigrams
        self._chunk = chunk_chars
        self._overlap = overlap_chars
        probe = self._encoder.normalize(_NORMALISATION_PROBE)
        self._prefix_chars = len(probe) - len(_NORMALISATION_PROBE)
        has_byte_fallback = self._encoder.is_byte(self._encoder.piece_to_id("<0xFF>"))
        self._can_splice = has_byte_fallback and probe.endswith(
            _NORMALISATION_PROBE.replace(" ", _SPACE)
        )

    def count(self, text: str) -> tuple[int, int, int]:
        """Return the token count, the chunk count and the number of times an overlap was widened."""
        if len(text) <= self._chunk + self._overlap or not self._can_splice:
            return len(self._encoder.encode(text)), 1, 0

        n_tokens, n_chunks, n_widenings = 0, 1, 0
        start = 0
        boundary = self._chunk
        overlap = self._overlap
        current_ends = self._token_ends(text, start, boundary + overlap)
        while boundary + overlap < len(text):
            next_boundary = boundary + max(self._chunk, overlap)
            next_ends = self._token_ends(text, boundary, next_boundary + self._overlap)
            common_ends = np.intersect1d(
                current_ends[current_ends > boundary],
                next_ends[next_ends < boundary + overlap],
            ).tolist()
            if splice := next(
                (offset for offset in common_ends if self._is_stable(text, offset)),
                None,
            ):
                # Up to the splice point, count the current chunk's tokens instead of the next chunk's.
                n_tokens += int(
                    np.count_nonzero(current_ends <= splice)
                    - np.count_nonzero(next_ends <= splice)
                )
                start = boundary
                boundary = next_boundary
                overlap = self._overlap
                current_ends = next_ends
                n_chunks += 1
            else:
                overlap *= 2
                current_ends = self._token_ends(text, start, boundary + overlap)
                n_widenings += 1
        return n_tokens + len(current_ends), n_chunks, n_widenings

    def _token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Return the end offset in `text` of each token in the chunk."""
        return np.cumsum(self._widths[self._encoder.encode(text[start:end])]) + (
            start - self._prefix_chars
        )

    def _is_stable(self, text: str, offset: int) -> bool:
        return text[offset - 1 : offset + 1].replace(" ", _SPACE) not in self._joinable
