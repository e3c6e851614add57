import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from creditloom.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from creditloom.llm.queries import text_near_duplicates
from creditloom.llm.shingle_weights import build_shingle_vectors
from creditloom.llm.weighted_sampling import weighted_minhash
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_column_by_id,
    documents,
    generate_words,
    read_sample_table,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def term_counts(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def tf_idf(texts: list[str]) -> list[dict]:
    counts = [term_counts(text) for text in texts]
    doc_freqs = Counter(shingle for shingles in counts for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        for shingle, doc_freq in doc_freqs.items()
    }
    return [
        {shingle: count * idf[shingle] for shingle, count in shingles.items()}
        for shingles in counts
    ]


def jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def brute_force_clusters(texts: list[str], threshold: float = 0.8) -> list[int]:
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    vectors = dict(zip(first_id_by_text.values(), tf_idf(list(first_id_by_text))))
    inverted_index = defaultdict(list)
    for doc_id, vector in vectors.items():
        for shingle in vector:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }
    weightings = vectors, {
        doc_id: term_counts(text) for text, doc_id in first_id_by_text.items()
    }
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if any(jaccard(weights[a], weights[b]) >= threshold for weights in weightings)
    )
    roots = reference_connected_components(vectors, edges)
    return [roots[first_id_by_text[text]] for text in texts]


def generate_near_duplicates(num_texts: int, seed: int) -> list[str]:
    """Generate a base text and variants, each made by replacing a few words in an earlier text."""
    rng = random.Random(seed)
    variants = [generate_words(300, seed)]
    for variant_id in range(1, num_texts):
        words = list(rng.choice(variants))
        for position in rng.sample(range(300), rng.randint(1, 4)):
            words[position] = f"edit{variant_id}"
        variants.append(words)
    return [" ".join(words) for words in rng.sample(variants, num_texts)]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    base = dict(zip(range(600), rng.exponential(3, 600)))
    perturbed = {
        element + 100: weight * rng.uniform(0.3, 3) for element, weight in base.items()
    }
    for variant in (
        perturbed,
        {element: 1.25 * weight for element, weight in base.items()},
    ):
        a, b = (
            weighted_minhash(np.array(list(v)), np.array(list(v.values())), 8_000, 0)
            for v in (base, variant)
        )
        assert (a == b).mean() == pytest.approx(jaccard(base, variant), abs=0.02)


@pytest.mark.parametrize("crowd_documents", [25, 50_000])
def test_shingle_vectors_preserve_similarity_across_counting_strategies(
    spark, crowd_documents
):
    texts = [
        *generate_near_duplicates(30, 0),
        "two words",
        "Two  WORDS",
        "la " * 50,
        "la " * 60 + "di da",
    ]
    rows = build_shingle_vectors(
        documents(spark, texts), len(texts), 300, 5, 0.01, 1, crowd_documents
    ).collect()
    actual = {row.doc_id: dict(zip(row.shingles, row.weights)) for row in rows}
    expected = tf_idf(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert jaccard(actual[a], actual[b]) == pytest.approx(
            jaccard(expected[a], expected[b])
        )


def test_query_matches_brute_force(spark, samples):
    texts = list(read_sample_table(samples, "documents").sort_values("doc_id").text)
    expected = brute_force_clusters(texts)
    assert collect_column_by_id(
        text_near_duplicates(spark, samples), "class_id"
    ) == expected and len(set(expected)) < len(set(texts))


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    texts = [*generate_near_duplicates(150, 1), *generate_near_duplicates(40, 2)]
    texts += [texts[7]] * 100
    expected = brute_force_clusters(texts)
    assert len(set(expected)) == 2
    assert (
        collect_column_by_id(
            find_near_duplicates(
                documents(spark, texts), MinHashConfig(tile_shingles=4_000)
            ),
            "class_id",
        )
        == expected
    )

    expected = brute_force_clusters(texts, 0.9)
    assert 10 < len(set(expected)) < 150
    assert (
        collect_column_by_id(
            find_near_duplicates(
                documents(spark, texts), MinHashConfig(0.9, tile_shingles=4_000)
            ),
            "class_id",
        )
        == expected
    )


def test_finds_all_near_duplicates_in_large_cluster(spark):
    original = generate_words(200, 3)
    rng = random.Random(3)

    def make_variant(variant_id: int, num_edits: int) -> str:
        positions = rng.sample(range(4, 196, 5), num_edits)
        return " ".join(
            f"edit{variant_id}" if position in positions else word
            for position, word in enumerate(original)
        )

    texts = [
        make_variant(variant_id, num_edits)
        for variant_id, num_edits in enumerate([0] + [4] * 400 + [12] * 5)
    ]
    assert collect_column_by_id(
        find_near_duplicates(documents(spark, texts)), "class_id"
    ) == [0] * 401 + list(range(401, 406))


def test_drop_compares_full_text_and_handles_edge_case_rows(spark):
    prefix, suffix_a, suffix_b = (
        " ".join(generate_words(60_000, seed)) for seed in range(3)
    )
    rows = [
        (1, f"{prefix} {suffix_a}"),
        (2, f"{prefix} {suffix_b}"),
        (3, f"New start. {prefix} {suffix_a}"),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, " "),
        (7, "So short"),
        (8, "so\nshort"),
        (9, "so"),
        (9, "so"),
        (None, "lost"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and collect_column_by_id(
        deduplicated.select("doc_id"), "doc_id"
    ) == [1, 2, 4, 6, 7, 9]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []
