"""Small test corpora and helpers. All texts here, including the malformed ones, are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO",
    "É é ß İ ΑΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "no\xa0break\N{EM SPACE}spaces\x85here\x1cand\x00nul",
    "漢字かな交じり文 🙂🙂 𝒳 x",
    "it's I'LL 12,345.6 <|endoftext|>tail <|startoftext|> <s> </s> <unk>",
    "\N{LOWER ONE EIGHTH BLOCK}lead   trail \r\n\r\nline\n",
    "# * $ % & | < > " * 3,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate random words, varied enough that two seeds share no shingles. Wrap at `words_per_line` if set."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}
