"""Synthetic test documents and reference implementations of word tokenization."""

from __future__ import annotations

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Inputs that have broken text operators: no words, unusual whitespace or Unicode, very long text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "1234 !?! ... 56",
    "no\u00a0break and\u2003wide \x1c unit\x85 separators \u3000\u3000 here \u2028",
    "İstanbul STRASSE Straße ÉTÉ été ǅ ﬁn",
    "汉字没有空格 😀😀 👩\u200d👩\u200d👧 e\u0301 \x00 nul",
    "it's I'll  they'RE\n\n\n  <|endoftext|>   done \n",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "again " * 3000,
    "x" * 70_000,
)


def make_edge_case_rows() -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` with IDs, plus a duplicate row and duplicate, null and min/max IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=9000))
    duplicate_and_null_rows = [
        (9003, "one"),
        (9003, "other"),
        (None, "nameless"),
        (None, None),
    ]
    return [
        *rows,
        *duplicate_and_null_rows,
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
    ]


def generate_text(
    seed: object, num_words: int, syllables: str = "ba ko li mu ne sa ti vo ru pe"
) -> str:
    """Generate ``num_words`` synthetic words. Shorter words repeat more often."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return split_words((text or "").translate(lowercase_map))
