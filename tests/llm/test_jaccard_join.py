"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from featureworks.llm import jaccard_join, parcels
from featureworks.llm.cliques import find_clique_edges
from featureworks.llm.components import connected_components
from featureworks.llm.count_tree import CountTree
from featureworks.llm.jaccard_join import JaccardJoin
from featureworks.llm.queries import JACCARD_CLASSES_SQL, jaccard_classes
from featureworks.llm.tiles import survivors
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import split_lowercase_words, make_edge_case_rows, generate_text


def reference_jaccard_components(rows, shingle_size, threshold_percent):
    """Return per-row (id, shingle count, component id, degree) and component member indices."""
    tokenized_docs = [split_lowercase_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    components = [{row_idx} for row_idx in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = components[i] | components[j]
            for row_idx in merged:
                components[row_idx] = merged
    member_ids = [
        {rows[row_idx][0] for row_idx in component} - {None} for component in components
    ]
    component_ids = (min(doc_ids, default=None) for doc_ids in member_ids)
    return (
        list(
            zip(
                (doc_id for doc_id, _ in rows),
                map(len, shingle_sets),
                component_ids,
                degrees,
            )
        ),
        components,
    )


def make_corpus():
    """Build near-duplicates, exact duplicates (a third of rows), boilerplate, ties and edge cases."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([12, 40, 40, 150, 600]):
        versions = [generate_text(seed, length).split()]
        for _ in range(30 if length == 150 else 8):
            words = list(rng.choice(versions))
            words[rng.randrange(len(words))] = generate_text(
                rng.random(), rng.randint(0, 2)
            )
            versions.append(words)
        texts += [" ".join(words) for words in versions]
    texts += [generate_text("hot", 30)] * 50 + [
        generate_text("hot", 30).upper(),
        generate_text("hot", 31),
    ]
    texts += [
        f"{generate_text('boilerplate', 25)} {generate_text(i, i)}" for i in range(12)
    ]
    texts += [" ".join(map(str, range(length))) for length in (19, 20, 23, 24, 25, 29)]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(),
        (None, texts[0]),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 1 << 18), (2, 60, 2500)]
)
def test_components_and_degrees_match_reference(
    request, documents, width, percent, block
):
    if block < 1 << 18:
        request.getfixturevalue("as_if_huge")
        request.getfixturevalue("monkeypatch").setattr(parcels, "DIRECT_SHARDS", 1)
    rows = make_corpus()
    result_df = JaccardJoin(width, percent, 4 * block, block).classes(documents(rows))
    assert_rows_equal(result_df, reference_jaccard_components(rows, width, percent)[0])


@pytest.mark.parametrize("block", [2500, 900], ids=["all tiles", "crowded buckets"])
def test_deduplicate_keeps_one_unmodified_document_per_component(documents, block):
    rows = make_corpus()
    components = set(map(frozenset, reference_jaccard_components(rows, 5, 80)[1]))
    expected = (
        min((rows[i] for i in component), key=lambda r: (r[0] is None, r[0]))
        for component in components
    )
    assert_rows_equal(
        JaccardJoin(block_shingles=block).deduplicate(documents(rows)),
        documents(expected),
    )


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the rows processed across all tiles."""
    row_count = spark.sparkContext.accumulator(0)

    def counting_wrapper(tile, percent):
        row_count.add(len(tile))
        return survivors(tile, percent)

    monkeypatch.setattr(jaccard_join, "survivors", counting_wrapper)
    return row_count


@pytest.fixture
def close_copies(spark):
    return spark.range(3000).selectExpr(
        "id AS doc_id", f"'{generate_text(0, 60)} ' || id AS text"
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    close_copies, compared
):
    deduplicated_df = JaccardJoin(block_shingles=10_000).deduplicate(close_copies)
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,)])
    assert compared.value == 2 * 3000


def test_near_duplicate_degrees_need_no_pairwise_comparisons(close_copies, compared):
    result_df = JaccardJoin(block_shingles=10_000).classes(close_copies)
    assert_rows_equal(result_df.select("component_id", "n_links"), [(0, 2999)] * 3000)
    assert compared.value == 0


def test_degrees_match_reference_inside_and_outside_cliques(documents, as_if_huge):
    rng, texts = random.Random(2), []
    for seed, num_edits in product(range(2), [0, 1, 1, 1, 1, 2, 3, 5] * 8):
        words = generate_text(seed, 130).split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["", "one", "two more"])
        texts += [" ".join(words)] * rng.randint(1, 2)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = JaccardJoin(4, 85, block_shingles=1500).classes(documents(rows))
    assert_rows_equal(result_df, reference_jaccard_components(rows, 4, 85)[0])


def test_clique_radius_is_half_the_distance_threshold(make):
    centre = list(range(40))
    within_radius = [centre, centre[4:], centre[:-4], [*centre, *range(50, 55)]]
    outside_radius = [centre[5:], [*centre, *range(60, 66)]]
    rows = [
        (i, 0, i + 1, shingles)
        for i, shingles in enumerate(within_radius + outside_radius)
    ]
    rows_without_centre = [(10, 1, 1, [1]), (11, 1, 1, [2])]
    schema = "set_id long, group long, copies long, shingles array<long>"
    result_df = find_clique_edges(make(schema, *rows, *rows_without_centre), 80)
    assert_rows_equal(result_df, [(0, 0, 9), (1, 0, 8), (2, 0, 7), (3, 0, 6)])


def test_jaccard_classes_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        jaccard_classes(spark, sample_dir), JACCARD_CLASSES_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None), (2, " ")]], ids=["empty", "wordless"]
)
def test_documents_without_words_are_not_deduplicated(documents, rows):
    assert_rows_equal(JaccardJoin().deduplicate(documents(rows)), documents(rows))


@pytest.mark.parametrize(("left", "right"), [(1, 1), (8, 9), (3, 200), (130, 65)])
def test_count_tree_pairs_match_brute_force(left, right):
    rng = np.random.default_rng(left)
    a, b = (rng.poisson(rng.integers(1, 9, (n, 1)), (n, 6)) + 1 for n in (left, right))

    def filter_by_similarity(x, y, pairs):
        overlaps, unions = (
            f(x[:, None], y).sum(axis=2) for f in (np.minimum, np.maximum)
        )
        return [pair for pair in pairs if 10 * overlaps[pair] >= 7 * unions[pair]]

    tree = CountTree(a)
    cross_pairs = [
        pair for batch in tree.pairs(CountTree(b), 70) for pair in zip(*batch)
    ]
    assert sorted(cross_pairs) == filter_by_similarity(
        a, b, product(range(left), range(right))
    )
    self_join_pairs = [
        tuple(sorted(pair)) for batch in tree.pairs(tree, 70) for pair in zip(*batch)
    ]
    assert sorted(self_join_pairs) == filter_by_similarity(
        a, a, combinations(range(left), 2)
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(make):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((leaf, 199) for leaf in range(100, 199)),
        (7, 7),
        (500, 500),
    ]
    result_df = connected_components(make("a long, b long", *edges, *edges))
    assert_rows_equal(
        result_df,
        [*((n, -20) for n in range(-19, 20)), *((n, 100) for n in range(101, 200))],
    )
