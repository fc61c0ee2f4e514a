"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import itertools
import random
import re
import string

import numpy as np

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
FULL_DOCS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka lo mi tu ren sa po vek".split(),
    "bb": "sch ung ber zü keit öl ach pf".split(),
    "cc": "да но ри ска лю жен то ч".split(),
}
# Synthetic edge cases: null, blanks, unusual whitespace, NUL, mixed scripts, special-token text, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE ",
    "two  words",
    "a\x00b c\u00a0d e\x0bf\x1cg",
    "É é İ ß ΣΑΣ 語 🛰 e\u0301.",
    "it's  <|endoftext|>\n\nthey'll,\nsee.<|startoftext|> 12345 ...",
    "12 34 !?",
    "z" * 700,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def mutate_words(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_duplicate_clusters(
    docs: list[tuple[int, str | None]], size: int
) -> list[tuple[int, int, int, bool]]:
    shingles = {doc_id: get_shingles(text, size) for doc_id, text in docs}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and labels[left_id] != labels[right_id]
        ):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def brute_force_repeat_removals(
    docs: list[tuple[int | None, str | None]], size: int
) -> list[tuple]:
    """Return the ID, original byte length, retained bytes and removed byte ranges of each document."""
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for rank, content in sorted(encoded):
        for start in range(len(content) - size + 1):
            min_rank_by_window.setdefault(content[start : start + size], rank)
    results = []
    for (doc_id, _), (rank, content) in zip(docs, encoded):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - size + 1):
            if min_rank_by_window[content[start : start + size]] < rank:
                removal_mask[start : start + size] = b"x" * size
        retained = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(content),
                retained,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
            )
        )
    return results
