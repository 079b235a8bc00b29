"""Pre-tokenize text into words for byte-pair encoding (BPE), as configured by a `tokenizers` JSON file."""

import json
import re

import regex
from tokenizers import Tokenizer

# A byte-level vocabulary maps these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_AS_LATIN_1 = str.maketrans(CHAR_TO_BYTE)

# Visible Latin characters exclude whitespace and combining marks, and all regex engines classify them identically.
_is_visible_latin = re.compile(r"[\x21-\x7E\xA1-\u024F]*").fullmatch
# These normalisation steps are therefore no-ops on visible Latin text.
_NOOP_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


class PreTokenizer:
    """Applies the normaliser and byte-level pre-tokenizer from a tokenizer `config`.

    If they only lowercase the text and extract regex matches, a fast path does so directly, which is much
    cheaper because it skips the library's offset tracking.
    """

    def __init__(self, config: dict):
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": config["model"] | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        pattern = _latin_word_pattern(config)
        self._latin_word = regex.compile(pattern) if pattern else None
        self.drops_white_space = all(
            self.words(f"a{space}b") == [b"a", b"b"] for space in " \t\n\v\f\r"
        )

    def words(self, text: str) -> list[bytes]:
        """Split `text` into non-empty, UTF-8 encoded words."""
        if self._latin_word and _is_visible_latin(text):
            return [
                word.encode() for word in self._latin_word.findall(text.lower()) if word
            ]
        pre_tokens = self._pre_tokenise(self._normalise(text))
        return [word.translate(_AS_LATIN_1).encode("latin-1") for word, _ in pre_tokens]


def _latin_word_pattern(config: dict) -> str | None:
    """Return the regex that matches words in lowercased, visible Latin text, or None if there is no fast path."""
    normaliser = config["normalizer"] or {}
    steps = [
        step
        for step in normaliser.get("normalizers", [normaliser])
        if step not in _NOOP_NORMALISERS
    ]
    match [*steps, *config["pre_tokenizer"].get("pretokenizers", [])]:
        case [
            {"type": "Lowercase"},
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            return pattern
    return None
