"""Test graph-based nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from bounceback.llm import queries
from bounceback.llm.neighbours import GraphIndex
from bounceback.llm.proximity_graph import NO_NODE, GraphBuilder
from tests.llm.samples import table
from tests.support import as_pandas, read_pandas_table


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id="bigint", embedding="array<float>")


def recall(results, points, query_ids, k):
    dot_products = points @ points.T
    assert results["score"].to_numpy() == pytest.approx(
        dot_products[results["query_id"], results["vec_id"]], 1e-12
    )
    np.fill_diagonal(dot_products, -np.inf)
    assert sorted(set(results["query_id"])) == list(query_ids)
    hits = 0
    for query_id, group in results.sort_values("rank").groupby("query_id"):
        assert group["rank"].tolist() == list(range(1, k + 1))
        assert group["score"].is_monotonic_decreasing
        hits += len(
            set(group["vec_id"])
            & set(np.argsort(-dot_products[query_id], kind="stable")[:k])
        )
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, data_dirs):
    embeddings = read_pandas_table(data_dirs["sf0.1"], "embeddings").sort_values(
        "vec_id"
    )
    results = as_pandas(queries.nearest_vectors(spark, data_dirs["sf0.1"]))
    points = np.stack(embeddings["embedding"]).astype(float)
    assert recall(results, points, range(0, len(embeddings), 20), 20) > 0.98


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    points[::3] = points[0]
    points[1::12] = points[1] + rng.normal(0, 0.01, (250, 24))
    points = np.round(points * 1024) / 1024
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = GraphIndex.build(
        embeddings_df, GraphBuilder(degree=20, beam=40), shard_rows=1000
    )
    assert index.nodes.selectExpr(
        "count(DISTINCT shard)", "sum(size(vec_ids))"
    ).first() == (3, 3000)
    results_df = index.search(
        embeddings_df.where("vec_id % 25 = 0"), k=10, beam=40, block_rows=50
    )
    assert recall(as_pandas(results_df), points, range(0, 3000, 25), 10) > 0.95


@pytest.mark.parametrize("relaxation", [1.0, 1.2, 3.0])
def test_pruning_matches_per_edge_reference(relaxation):
    rng = np.random.default_rng(2)
    coords = rng.normal(size=(60, 3))
    candidates = np.array(
        [rng.permutation([*range(20, 60), NO_NODE])[:30] for _ in range(20)]
    )
    distances = np.linalg.norm(coords[:, None] - coords, axis=2)
    points = np.column_stack([coords, -np.square(coords).sum(axis=1) / 2])
    pruned = GraphBuilder(12, relaxation=relaxation).prune(
        points, np.arange(20), candidates
    )
    for node, edges in enumerate(pruned):
        selected = set()
        for factor in (1.0, relaxation):
            for candidate in sorted(
                set(candidates[node]) - {NO_NODE}, key=distances[node].item
            ):
                if all(
                    factor * distances[neighbour, candidate]
                    > distances[node, candidate]
                    for neighbour in selected
                ):
                    selected |= {candidate} if len(selected) < 12 else set()
        assert set(edges) - {NO_NODE} == selected


def test_search_reaches_all_nodes_when_beam_exceeds_graph_size():
    points = np.random.default_rng(1).lognormal(0, 2, (300, 5))
    (node_ids,) = (
        GraphBuilder(degree=2, beam=4)
        .build(points)
        .search(points, points[:1], beam=305)
    )
    assert sorted(node_ids) == [NO_NODE] * 5 + list(range(300))


def test_handles_invalid_duplicate_and_tied_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [1.0, 5.0]),
        (4, [-2.0, 1.0]),
        (5, [1.0] * 3),
    ]
    rows += [
        rows[0],
        (2, [9.0, 9.0]),
        (None, [7.0, 7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows = make_embeddings_df(spark, rows)
    results_df = GraphIndex.build(rows).search(rows.where("vec_id not in (1, 2)"), k=20)
    assert sorted(results_df.collect()) == [
        *[(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, -2.0)],
        *[(4, 1, 1, 3.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert GraphIndex.build(empty_df).search(single_row_df, k=3).collect() == []
    assert GraphIndex.build(single_row_df).search(empty_df, k=3).collect() == []
