"""Test the Jaccard similarity join and its steps against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import queries, queries_sql
from bounceback.llm.components import connected_components
from bounceback.llm.jaccard import NEAR_DUPLICATE_SIMILARITY, JaccardJoin
from bounceback.llm.shingle_index import (
    find_candidate_family_pairs,
    find_dissimilar_sets,
    summarize_shingle_sets,
)
from bounceback.llm.shingles import SetGroup, ShingleSimilarity
from bounceback.sources.tables import create_small_df
from tests.llm.samples import BLANK_TEXTS, documents, to_sorted_tuples
from tests.support import assert_same_rows, index_by_key, run_sql

small_sets = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while any(root[src] != root[dst] for src, dst in edges):
        for src, dst in edges:
            root[src] = root[dst] = min(root[src], root[dst])
    return root


def generate_near_duplicates(count):
    """Generate texts by mutating earlier ones, so that many pairs lie close to any threshold."""
    rng = random.Random(6)
    texts = [
        [f"w{rng.randrange(40)}" for _ in range(size)]
        for size in (2, 9, 30, 70, 70, 120)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts[: rng.choice([6, count])]))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            n_removed = rng.randrange(3)
            words[start : start + n_removed] = [
                f"W{rng.randrange(99)}"
            ] * rng.randrange(2)
        texts.append(words)
    return [rng.choice([" ", "\n\t"]).join(words) for words in texts]


@settings(deadline=None, max_examples=300)
@given(small_sets, st.sampled_from([30, 50, 80, 100]))
def test_block_skipping_has_no_false_negatives(sets, percent):
    similarity = ShingleSimilarity(percent=percent)
    postings = [
        (shingle, len(shingle_set), position, set_id)
        for set_id, shingle_set in enumerate(sets)
        for position, shingle in enumerate(
            sorted(shingle_set)[: similarity.prefix_length(len(shingle_set))]
        )
    ]
    *columns, set_ids = np.array(sorted(postings)).T
    probe_idx, match_idx = similarity.probe_lists(*columns)
    match_counts = Counter(
        map(frozenset, zip(set_ids[probe_idx], set_ids[match_idx], strict=True))
    )
    for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2):
        smaller, larger = sorted([len(a), len(b)])
        if 100 * len(a & b) >= percent * len(a | b):
            assert (
                match_counts[frozenset([id_a, id_b])]
                >= similarity.least_matches(larger, smaller)
                > 0
            )
        elif 100 * smaller < percent * larger:
            assert not match_counts[frozenset([id_a, id_b])]


def test_position_and_size_filters_prune_candidates():
    sizes = np.array([50, 100, 100, 100, 100])
    positions = np.array([0, 0, 3, 19, 20])
    probe_idx, match_idx = NEAR_DUPLICATE_SIMILARITY.probe_lists(
        np.zeros(5, int), sizes, positions
    )
    assert (probe_idx.tolist(), match_idx.tolist()) == ([2], [1])


@settings(deadline=None)
@given(small_sets, small_sets)
def test_anchor_based_overlap_counts_are_exact(sets, other_sets):
    def make_group(members):
        flattened = np.array(
            [shingle for member in members for shingle in sorted(member)]
        )
        return SetGroup.of(
            np.arange(len(members)), flattened, np.array(list(map(len, members)))
        )

    expected = [[len(a & b) for b in other_sets] for a in sets]
    assert make_group(sets).overlaps(make_group(other_sets)).tolist() == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(400, 600)],
        (700, 700),
    ]
    actual_df = connected_components(
        create_small_df(spark, edges, {"left": "bigint", "right": "bigint"})
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(actual_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize(("width", "percent", "group_sets"), [(5, 80, 4), (2, 65, 256)])
def test_pairs_and_components_match_brute_force(spark, width, percent, group_sets):
    texts = generate_near_duplicates(400)
    sets = [shingles(text, width) for text in texts]
    class_ids = {
        i: sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    }
    similar_pairs = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(set(class_ids.values())), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    }
    join = JaccardJoin.of(
        documents(spark, texts), ShingleSimilarity(width, percent), group_sets
    )
    assert index_by_key(join.membership(), "doc_id", "class_id") == class_ids
    assert sorted(join.pairs().collect()) == [
        (*pair, jaccard) for pair, jaccard in similar_pairs.items()
    ]
    roots = reference_connected_components(
        class_ids, [*similar_pairs, *class_ids.items()]
    )
    expected = {i: (len(shingle_set), roots[i]) for i, shingle_set in enumerate(sets)}
    assert (
        index_by_key(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_splitting_long_posting_lists_preserves_candidates(spark, monkeypatch):
    monkeypatch.setattr("bounceback.llm.shingle_index.MAX_COMMON_SHINGLES", 50)
    summaries = summarize_shingle_sets(
        documents(spark, generate_near_duplicates(200)), NEAR_DUPLICATE_SIMILARITY
    )
    unsplit_pairs, split_pairs = (
        find_candidate_family_pairs(
            summaries, NEAR_DUPLICATE_SIMILARITY, size
        ).collect()
        for size in (512, 2)
    )
    assert unsplit_pairs and set(unsplit_pairs) <= set(split_pairs)


def test_large_near_duplicate_cluster_yields_few_candidates(spark):
    words = [f"w{i}" for i in range(150)]
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(3000)
    ]
    docs_df = documents(spark, texts)
    assert (
        find_candidate_family_pairs(
            summarize_shingle_sets(docs_df, NEAR_DUPLICATE_SIMILARITY),
            NEAR_DUPLICATE_SIMILARITY,
        ).count()
        < 10
    )
    assert JaccardJoin.of(docs_df).without_duplicates().select("doc_id").collect() == [
        (0,)
    ]


def test_prunes_pages_sharing_only_boilerplate_but_finds_near_duplicates(spark):
    def make_page(page_id, n_unique_words):
        return " ".join(
            [*map(str, range(100)), *[f"p{page_id}w{i}" for i in range(n_unique_words)]]
        )

    texts = [make_page(page_id, 16) for page_id in range(300)] + [
        make_page(n, 14) for n in range(20)
    ]
    docs_df = documents(spark, texts)
    assert (
        find_dissimilar_sets(
            summarize_shingle_sets(docs_df, NEAR_DUPLICATE_SIMILARITY),
            NEAR_DUPLICATE_SIMILARITY,
        ).count()
        == 280
    )
    actual = index_by_key(
        JaccardJoin.of(docs_df, group_sets=16).components(), "doc_id", "component_id"
    )
    assert actual == {doc_id: doc_id % 300 for doc_id in range(320)}


def test_sample_matches_reference_sql(spark, corpus_dir):
    actual_df = queries.near_duplicate_components(spark, corpus_dir)
    assert_same_rows(
        actual_df, run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    )


def test_handles_nulls_duplicates_ties_and_very_long_texts(spark, as_if_large):
    long_text = " ".join(map(str, range(400_000)))
    rows = [
        *[(doc_id, text, 0, doc_id, True) for doc_id, text in enumerate(BLANK_TEXTS)],
        (3, "a b c d e f g h i", 5, 3, True),
        (3, "a b c d e f g h i", 5, 3, False),
        (4, "A b c d e f g h", 4, 3, False),
        (None, "a b c d e f g h i", 5, 3, False),
        (4, "É b", 1, 4, True),
        (None, "é b", 1, None, True),
        (7, long_text, 399_996, 7, True),
        (8, long_text + " end", 399_997, 7, False),
        (9, long_text[: long_text.index(" 300000")], 299_996, 9, True),
    ]
    ids, texts, *_ = zip(*rows)
    join = JaccardJoin.of(documents(spark, texts, ids))
    assert to_sorted_tuples(join.components()) == to_sorted_tuples(
        [(row[0], *row[2:4]) for row in rows]
    )
    ids, texts, *_ = zip(*[row for row in rows if row[4]])
    assert to_sorted_tuples(join.without_duplicates()) == to_sorted_tuples(
        documents(spark, texts, ids)
    )


def test_handles_empty_input(spark):
    join = JaccardJoin.of(documents(spark, []))
    assert join.pairs().isEmpty() and join.components().isEmpty()
    assert join.without_duplicates().isEmpty()
