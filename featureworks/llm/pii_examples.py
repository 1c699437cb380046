"""Synthetic training data for the PII detector, for use when no hand-labelled data is available.

Random values in PII formats and non-PII hard negatives are inserted between words sampled from the
corpus. None of the values are real.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, regexp_extract_all

from featureworks.llm.corpus import SampleLimit
from featureworks.llm.pii_candidates import CUES, KEY_PREFIXES, KINDS, passes_luhn
from featureworks.runtime.scratch import materialize

# In a format, each of these placeholders is replaced with a random character from its alphabet.
# {word}, {octet}, {year}, {small}, {suffix} and {prefix} are substituted as well.
_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

_FORMATS = {
    "email": (
        "{word}@{word}.{suffix}",
        "{word}.{word}@{word}.{suffix}",
        "{word}_##@{word}#.{word}.{suffix}",
        "{word} @ {word}.{suffix}",
        "{word} [at] {word} [dot] {suffix}",
        "{word}.{word}(at){word}.{suffix}",
        "{word} at {word} dot {suffix}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "192.168.{small}.{octet}",
        "2001:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2001:db8::~~~",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "34#############",
        "6##################",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+33 # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "0##/#######",
    ),
    "secret": ("~" * 18, "~" * 32, "~" * 40, "*" * 10, "*" * 24, "{word}{word}##!"),
}

# Access keys that can be recognised without a context keyword.
_KEY_FORMATS = ("{prefix}" + "^" * 16, "{prefix}" + "*" * 24, "{prefix}" + "*" * 36)

# Hard negatives that are non-PII regardless of context.
_NON_PII_FORMATS = (
    "{year}-0#-1#",
    "1#.0#.{year}",
    "0#/2#/{year}",
    "{year}-0#-2# 1#:3#:0#",
    "{year}-{year}",
    "({year}-{year})",
    "{year} {year} {year} {year}",
    "{small} {octet} {small} {octet} {octet} {small}",
    "{small}.{small}.{small}",
    "{small}.{small}",
    "#.#######",
    "##.#### -##.####",
    "# ### ###",
    "#.###.###",
    "$#####.##",
    "#######",
    "#########",
    "16########",
    "17###########",
    "978-#-###-#####-#",
    "3##.4##.9##.{octet}",
    "1.3.6.1.{small}.{small}.{octet}",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "~" * 40,
    "{word}@{small}.{small}.{small}",
    "{word}={word}{word}",
    '{word} = "{word}_{word}"',
    "{word}: {word}{word}",
    "https://{word}.{suffix}/{word}/{year}/{word}-{word}",
    "{word}::{word}",
)

# Hard negatives that only the preceding context keyword distinguishes from PII.
_CUED_FORMATS = (
    "#" * 12,
    "#" * 16,
    "###-###-####",
    "{small}.{small}.{small}.{small}",
    "*" * 24,
)

_SUFFIXES = ("com", "org", "net", "de", "fr", "es", "io", "info")
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Sample limits for the filler vocabulary, and the number of most frequent words to keep.
_FILLER_SAMPLE = SampleLimit(rows=500, text_bytes=2 << 20)
_FILLER_WORDS = 5000


def generate_synthetic_examples(
    docs: DataFrame, count: int = 10_000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` short texts annotated with PII ``spans`` (``kind``, ``start``, ``end``)."""
    sample = _FILLER_SAMPLE.draw(docs, docs.select("doc_id", lit(1).alias("label")))
    words = regexp_extract_all("text", lit(r"\p{L}{2,20}"), 0)
    word_counts = sample.select(explode(words).alias("word")).groupBy("word").count()
    filler = [
        row.word
        for row in word_counts.orderBy(desc("count"), "word").take(_FILLER_WORDS)
    ]
    generate_batches = partial(_generate_example_batches, [*filler, *_SUFFIXES], seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return materialize(
        docs.sparkSession.range(count).mapInArrow(generate_batches, schema)
    )


def _generate_example_batches(
    filler: Sequence[str], seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        generators = (
            _ExampleGenerator(f"{seed}:{row_id}", filler)
            for row_id in batch["id"].to_pylist()
        )
        texts, spans = zip(*(generator.example() for generator in generators))
        yield pa.record_batch(
            {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_TYPE)}
        )


class _ExampleGenerator:
    """Generates one example. Also acts as the ``format_map`` mapping for a format's named fields."""

    def __init__(self, seed: str, filler: Sequence[str]):
        self._random = random.Random(seed)
        self._choose = self._random.choice
        self._fields = {
            "word": filler,
            "octet": range(256),
            "year": range(1950, 2040),
            "small": range(13),
            "suffix": _SUFFIXES,
            "prefix": KEY_PREFIXES,
        }

    def __getitem__(self, field: str) -> object:
        return self._choose(self._fields[field])

    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        """Return a text with one or two adjacent values between filler words, and its PII spans."""
        text, spans = self._words(), []
        for _ in range(self._choose((1, 1, 2))):
            kind = self._choose(KINDS) if self._chance(0.5) else None
            prefix, value, suffix = self._personal(kind) if kind else self._harmless()
            text += prefix
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += (
                value
                + suffix
                + self._choose((" ", " ", " ", " ", ", ", ". ", ".\n", "\n"))
            )
        return text + self._words(), spans

    def _personal(self, kind: str) -> tuple[str, str, str]:
        if kind == "secret" and self._chance(0.35):
            return "", self._value(_KEY_FORMATS), ""
        value = self._value(_FORMATS[kind])
        if kind == "secret":
            quote = self._choose(("", '"', "'"))
            return self._cue(kind, ("=", " = ", ": ")) + quote, value, quote
        # A mistyped card number still leaks most of its digits, so some keep an invalid check digit.
        if kind == "card" and self._chance(0.8):
            digits = "".join(filter(str.isdigit, value[:-1]))
            value = value[:-1] + next(
                d for d in string.digits if passes_luhn(digits + d)
            )
        if self._chance(0.05):
            return "(", value, ")"
        return self._cue(kind, (" ", ": ")) if self._chance(0.35) else "", value, ""

    def _harmless(self) -> tuple[str, str, str]:
        if self._chance(0.2):
            cue = self._cue("other", (" ", ": ", " no. ", " #"))
            return cue, self._value(_CUED_FORMATS), ""
        return "", self._value(_NON_PII_FORMATS), ""

    def _value(self, formats: Sequence[str]) -> str:
        chars = (
            self._choose(_ALPHABETS.get(char, char)) for char in self._choose(formats)
        )
        return "".join(chars).format_map(self)

    def _cue(self, kind: str, separators: Sequence[str]) -> str:
        apply_case = self._choose((str.lower, str.capitalize, str.upper))
        return apply_case(self._choose(CUES[kind])) + self._choose(separators)

    def _words(self) -> str:
        separators = (" ", " ", " ", " ", ", ", ". ")
        return "".join(
            f"{self['word']}{self._choose(separators)}"
            for _ in range(self["small"] // 2)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
