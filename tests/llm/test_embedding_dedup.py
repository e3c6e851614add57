import numpy as np
import pytest

from creditloom.llm.embedding_dedup import find_embedding_duplicates
from creditloom.llm.product_quantiser import ProductQuantiser, l2_normalise
from creditloom.llm.queries import embedding_near_duplicates
from tests.llm.support import (
    read_sample_table,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalised = l2_normalise(vectors)
    adjacency = (
        (normalised @ normalised.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def run_embedding_dedup(
    spark, vectors: np.ndarray, labels: np.ndarray, **kwargs
) -> list[tuple]:
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return collect_sorted_rows(
        find_embedding_duplicates(create_df(spark, EMBEDDING_SCHEMA, rows), **kwargs)
    )


def test_query_matches_brute_force(spark, samples):
    embeddings = read_sample_table(samples, "embeddings").sort_values("vec_id")
    expected = brute_force_duplicates(
        np.stack(embeddings.embedding), embeddings.label.to_numpy()
    )
    assert collect_sorted_rows(embedding_near_duplicates(spark, samples)) == expected


def test_finds_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalise(rng.standard_normal((1_500, 64)))
    vectors = np.concatenate(
        [
            originals,
            rotate_vectors(originals, 0.930001, rng),
            rotate_vectors(originals, 0.929999, rng),
        ]
    )
    match_counts = np.array(
        [
            row[1]
            for row in run_embedding_dedup(
                spark, vectors, np.zeros(4_500, int), sample_rows=1_000
            )
        ]
    )
    assert (
        match_counts[:1_500] == match_counts[1_500:3_000]
    ).all() and match_counts.max() == 1
    assert match_counts[:1_500].mean() >= 0.99 and not match_counts[3_000:].any()


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force_across_tiles(
    spark,
):
    rng = np.random.default_rng(1)
    random_vectors = l2_normalise(rng.standard_normal((300, 30)))
    chain = [random_vectors[:1]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    cluster = rotate_vectors(np.tile(random_vectors[1], (240, 1)), 0.966, rng)
    vectors = rng.permutation(
        np.concatenate(
            [
                random_vectors,
                *chain,
                cluster,
                np.tile(cluster[0], (60, 1)),
                7 * cluster[:5],
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    assert run_embedding_dedup(
        spark, vectors, labels, tile_rows=50, recall=1.0
    ) == brute_force_duplicates(vectors, labels)


def test_approximate_distances_are_within_quantisation_error_and_prune_most_pairs():
    vectors = l2_normalise(np.random.default_rng(2).standard_normal((2_000, 64)))
    quantiser = ProductQuantiser.fit(vectors, 20, 0.93, 0.99, seed=0)
    cell_ids, codes, error = quantiser.encode(vectors)
    in_cell = cell_ids == 3
    approximate = quantiser.distances(vectors, 3, codes[in_cell])
    exact = np.linalg.norm(vectors[in_cell, None] - vectors, axis=2)
    assert quantiser.probes(vectors, cell_ids)[1].mean() < 10
    assert (np.abs(approximate - exact) <= error[in_cell, None] + 1e-3).all()
    assert (approximate - error[in_cell, None] <= np.sqrt(2 - 2 * 0.93)).mean() < 0.01


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e200, 2e200], 1),
        (22, [1e-200, 2e-200], 1),
    ]
    rows += [(30, [1.0, 2.0, *[0.0] * 7], 1), (31, [1.0, 2.1, *[0.0] * 7], 1)]
    actual = collect_sorted_rows(
        find_embedding_duplicates(
            with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows))
        )
    )
    expected_matches = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert (
        actual == [(vec_id, 0, vec_id, True) for vec_id in range(15)] + expected_matches
    )


@pytest.mark.parametrize("rows", [[], [(4, [1.0], 1)]])
def test_empty_and_single_row_inputs_have_no_duplicates(spark, rows):
    assert (
        collect_sorted_rows(
            find_embedding_duplicates(create_df(spark, EMBEDDING_SCHEMA, rows))
        )
        == [(4, 0, 4, True)][: len(rows)]
    )
