"""Byte-pair encoding and decoding of documents, using byte-level vocabularies from `tokenizers` JSON files.

`pre_tokens` splits text into words using the file's rules, and `merge_trees` applies merges within each word.
Processing is map-only, with no shuffle; only the tokenizer file is broadcast. Each input row produces one
output row, so duplicate rows and null ids are preserved.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierlake.llm.batches import (
    to_list_array,
    map_chunks,
    split_words,
    select_utf8_texts,
)
from tierlake.llm.expressions import document_id
from tierlake.llm.merge_trees import GAP, MergeRules
from tierlake.llm.pre_tokens import CHAR_TO_BYTE, PreTokenizer

_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_OVERHEAD = 110


def encode(docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return `doc_id`, the `keep` columns and each text's token `ids`, without adding tokens or truncating.

    Special tokens that appear literally in the text are encoded as those tokens. Empty text produces no ids.
    """
    return _map_with_codec(
        select_utf8_texts(docs, *keep),
        "text",
        tokenizer_path,
        lambda codec, texts: [codec.encode(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the `decoded` text of `ids`, including special tokens. Null and unknown ids are skipped."""
    rows = encoded_df.select(document_id(), "ids")
    return _map_with_codec(
        rows,
        "ids",
        tokenizer_path,
        lambda codec, ids: [codec.decode(ids)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `encode` columns plus the `decoded` text in a single pass, to detect lossy tokenization."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _map_with_codec(
        select_utf8_texts(docs, *keep),
        "text",
        tokenizer_path,
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def _map_with_codec(
    rows: DataFrame, column: str, tokenizer_path: str, convert: Callable, schema: str
) -> DataFrame:
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(config_json))
    broadcast_config = rows.sparkSession.sparkContext.broadcast(config_json)
    passthrough_types = dict(rows.drop(column).dtypes)

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = None
        for chunk in chunks:
            codec = codec or Codec(broadcast_config.value)
            yield [
                *(chunk[name] for name in passthrough_types),
                *convert(codec, chunk[column]),
            ]

    passthrough_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in passthrough_types.items()
    )
    return map_chunks(
        rows, process_partition, f"{passthrough_schema}, {schema}", column
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer is not a byte-level BPE")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    unsupported = {
        "dropout": model.get("dropout"),
        "a subword prefix": model.get("continuing_subword_prefix"),
        "ignore_merges": model.get("ignore_merges"),
        "its kind of decoder": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "bytes without a token": any(
            char + suffix not in model["vocab"]
            for char in CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "added tokens that are not literal": any(
            token[f] for token in config["added_tokens"] for f in flags
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"unsupported in this tokenizer: {', '.join(found)}")


class Codec:
    """Per-task BPE encoder and decoder with a size-bounded cache of encoded text segments."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        self._finder = PreTokenizer(config)

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            token.encode(): np.int32(token_id).tobytes()
            for token, token_id in added_tokens.items()
        }
        added_pattern = (
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or b"(?!)"
        )
        self._split_at_added = re.compile(b"(%s)" % added_pattern).split

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_id, self._final_id = (
            np.array(
                [
                    vocabulary[char + suffix]
                    for char in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

        self._spells_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._spellings = pa.array(
            [self._spell(id_to_token.get(i)) for i in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._known = dict(self._added)
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. If whitespace is only a delimiter, each distinct word is encoded once."""
        segments, segment_counts = self._stretches(texts)
        dict_encoded = pc.dictionary_encode(segments)
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = dict(self._added), 0
        self._learn(list(filterfalse(self._known.__contains__, distinct)))
        packed = pa.array(
            list(map(self._known.__getitem__, distinct)), pa.binary()
        ).take(dict_encoded.indices)
        joined = pc.binary_join(to_list_array(packed, segment_counts), b"").to_pylist()
        return to_list_array(
            np.frombuffer(b"".join(joined), np.int32), [len(ids) // 4 for ids in joined]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. If no decoder is configured, join tokens with spaces, as `tokenizers` does."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(ids)), lengths)[
                tokens.is_valid().to_numpy(zero_copy_only=False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(ids))
        joined = pc.binary_join(
            to_list_array(tokens, lengths), b"" if self._spells_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _spell(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        is_byte_level = self._spells_bytes and all(
            char in CHAR_TO_BYTE for char in token
        )
        return bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, Sequence[int]]:
        """Return a flat array of independently encodable segments and the segment count per text."""
        parts = [self._split_at_added(text) for text in texts.to_pylist()]
        if self._finder.drops_white_space:
            return split_words(pa.array(map(b" ".join, parts), pa.binary()))
        return pa.array(chain.from_iterable(parts), pa.binary()), list(map(len, parts))

    def _learn(self, segments: list[bytes]) -> None:
        words, word_offsets = [], [0]
        for segment in segments:
            words += self._finder.words(segment.decode(errors="replace"))
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        byte_values = np.frombuffer(b"".join(words), np.uint8)
        last_indices = np.cumsum(lengths) - 1
        symbols = self._inner_id[byte_values]
        symbols[last_indices] = self._final_id[byte_values[last_indices]]

        merged = self._merges.apply(symbols, lengths)
        ids = merged[merged != GAP].astype(np.int32).tobytes()
        byte_offsets = (
            4 * np.append(0, np.cumsum(merged != GAP)[last_indices])[word_offsets]
        )
        self._known.update(
            zip(
                segments,
                [ids[start:end] for start, end in pairwise(byte_offsets.tolist())],
            )
        )
        self._known_bytes += (
            sum(map(len, segments)) + len(ids) + _CACHE_ENTRY_OVERHEAD * len(segments)
        )
