"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

import random
from itertools import combinations

import pytest
import regex

from featureworks.llm.decontamination import WORD_PATTERN, SpacedSeeds
from tests.compare import assert_rows_equal
from tests.llm.texts import make_edge_case_rows, generate_text
from tests.plans import recorded_plans

ITEMS_SCHEMA = "item_id long, text string"


def reference_window_matches(rows, items):
    def tokenize(text):
        return regex.findall(WORD_PATTERN, (text or "").lower())

    for (doc_id, text), (item_id, item) in (
        (row, item) for row in rows for item in set(items)
    ):
        text, item = tokenize(text), tokenize(item)
        window = min(len(item), 13)
        for offset in range(-len(item), len(text)) if len(item) >= 8 else ():
            positions = range(max(0, -offset), min(len(item), len(text) - offset))
            mismatches = [item[i] != text[i + offset] for i in positions]
            starts = range(len(positions) - window + 1)
            match_starts = [
                i
                for i in starts
                if sum(mismatches[i : i + window]) <= 2 * (window == 13)
            ]
            if match_starts:
                item_start = positions[match_starts[0]]
                span = mismatches[match_starts[0] : match_starts[-1] + window]
                yield doc_id, item_id, item_start + offset, item_start, len(span), sum(
                    span
                )


def replace_words(text, positions):
    return " ".join(
        "zzz" if i in positions else word for i, word in enumerate(text.split())
    )


def test_overlaps_match_sliding_window_reference(documents, make, either_size):
    long, exact, short, tiny = (
        generate_text(length, length) for length in (45, 13, 9, 5)
    )
    items = [
        *enumerate([long, exact, short, tiny, None]),
        (0, long),
        (None, "again " * 14),
    ]
    rng = random.Random(0)
    variants = [
        *(replace_words(exact, positions) for positions in combinations(range(13), 2)),
        *(replace_words(exact, rng.sample(range(13), 3)) for _ in range(10)),
        *(replace_words(long, rng.sample(range(45), count)) for count in range(0, 16)),
        *(
            short,
            replace_words(short, [4]),
            tiny,
            f"{long} and {long}",
            long.upper().replace(" ", ",\n"),
        ),
    ]
    texts = [
        f"{generate_text(-i, i % 7)} {text} {generate_text(i + 99, i % 3)}"
        for i, text in enumerate(variants)
    ]
    truncated = [
        " ".join(long.split()[part])
        for part in (slice(12), slice(13), slice(-14, None))
    ]
    rows = [
        *enumerate([*texts, *truncated, f"{generate_text(0, 9000)} {exact}"]),
        (0, texts[0]),
        *make_edge_case_rows(),
    ]
    expected = list(reference_window_matches(rows, items))
    assert len(expected) > 100
    assert_rows_equal(
        SpacedSeeds().overlaps(documents(rows), make(ITEMS_SCHEMA, *items)), expected
    )


def test_flag_and_remove_use_only_builtin_functions(spark, documents, make):
    first = generate_text(1, 20)
    second = generate_text(2, 30)
    contaminated_rows = [
        (1, f"{first}. {second}"),
        (None, replace_words(first, [3, 15])),
    ]
    docs_df = documents(contaminated_rows + make_edge_case_rows())
    items_df = make(ITEMS_SCHEMA, (1, first), (2, second))
    with recorded_plans(spark) as plans:
        flagged_df = SpacedSeeds().flag(docs_df, items_df)
        decontaminated_df = SpacedSeeds().remove(docs_df, items_df)
        clean_rows = [(doc_id, False, 0, 0) for doc_id, _ in make_edge_case_rows()]
        assert_rows_equal(
            flagged_df, [(1, True, 2, 30), (None, True, 1, 20), *clean_rows]
        )
        assert_rows_equal(decontaminated_df, documents(make_edge_case_rows()))
    assert any("regexp_extract_all" in plan for plan in plans)
    assert not regex.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_inputs_report_no_contamination(documents, make):
    docs_df = documents([(1, generate_text(1, 20))])
    items_df = make(ITEMS_SCHEMA, (1, generate_text(1, 20)))
    assert_rows_equal(
        SpacedSeeds().flag(docs_df, make(ITEMS_SCHEMA)), [(1, False, 0, 0)]
    )
    assert SpacedSeeds().remove(documents([]), items_df).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(min_words=5)
