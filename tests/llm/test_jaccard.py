"""Tests that the MinHash LSH join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from changeledger.llm.components import component_roots
from changeledger.llm.jaccard import (
    JoinSettings,
    keep_one_per_class,
    find_similar_pairs,
    cluster_by_similarity,
)
from changeledger.llm.minhash import (
    Banding,
    compute_band_keys,
    choose_banding,
    generate_permutations,
    hash_ngrams,
)
from changeledger.llm.queries import near_duplicate_classes
from tests.comparing import to_multiset, index_by_key
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    add_conflicting_columns,
)


def all_links(texts: dict[int, str]) -> dict[tuple[int, int], float]:
    tokens = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for doc_id, words in tokens.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def compute_classes_and_link_counts(
    texts: dict[int, str],
) -> dict[int, tuple[int, int]]:
    edges, clusters = all_links(texts), {doc_id: {doc_id} for doc_id in texts}
    for a, b in edges:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        doc_id: (min(clusters[doc_id]), sum(doc_id in pair for pair in edges))
        for doc_id in texts
    }


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return borderline near-duplicates, a transitive chain, texts sharing a passage, and a pair at exactly 0.8."""
    rng = Random(0)
    words = generate_prose(0, 120).split()
    near_duplicates = [
        " ".join(f"x{n}" if rng.random() < 0.012 else word for word in words)
        + f" end{n}"
        for n in range(60)
    ]
    chain = [
        " ".join(f"w{k}" for k in range(8 * n, 8 * n + 100))
        for n in rng.sample(range(20), 20)
    ]
    shared_prefix_texts = [
        f"{generate_prose(1, 80)} {generate_prose(100 + n, 20)}" for n in range(40)
    ]
    return [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        "a b c d e f g h",
        "A b c d e f g h i",
        "a b c d e f g",
    ]


def test_sample_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_classes_and_link_counts(
        {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    )
    assert (
        index_by_key(
            near_duplicate_classes(spark, data_dir), "doc_id", "class_id", "n_links"
        )
        == expected
    )


def test_edges_are_counted_exactly_once_when_groups_span_many_cells(
    spark, texts, tiny_slices
):
    texts_with_duplicates = [*texts, *[texts[3]] * 60]
    clusters_df = cluster_by_similarity(
        create_documents_df(spark, texts_with_duplicates), JoinSettings(cell_texts=7)
    )
    assert index_by_key(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == compute_classes_and_link_counts(dict(enumerate(texts_with_duplicates)))
    assert to_multiset(clusters_df, "copy_of")[3,] == 61


def test_pairs_have_exact_jaccard_similarity(spark, texts):
    actual = find_similar_pairs(
        create_documents_df(spark, [*texts, texts[0]]), JoinSettings(cell_texts=20)
    ).collect()
    assert sorted(actual) == sorted(
        (*pair, similarity)
        for pair, similarity in all_links(dict(enumerate(texts))).items()
    )


def test_band_collision_rate_matches_expected_probability():
    banding = choose_banding(0.8, 0.9999, 300)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    token_lists = [[f"{n}w{k}" for k in range(104)] for n in range(500)]
    full_hashes, prefix_hashes = (
        [hash_ngrams(" ".join(tokens[:end]), 5) for tokens in token_lists]
        for end in (104, 84)
    )
    collisions = compute_band_keys(
        full_hashes, generate_permutations(banding)
    ) == compute_band_keys(prefix_hashes, generate_permutations(banding))
    assert (
        collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.015)
        and collisions.any(axis=1).all()
    )
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_finds_connected_components_of_long_shuffled_path(spark):
    nodes = Random(0).sample(range(200), 200)
    with component_roots(
        spark.createDataFrame(
            [*zip(nodes, nodes[1:]), (500, 500)], "node int, other int"
        )
    ) as roots_df:
        assert index_by_key(roots_df, "node", "root") == dict.fromkeys(range(1, 200), 0)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_df = add_conflicting_columns(
        create_df(spark, "documents", make_edge_case_documents())
    )
    blank_docs = {(doc_id, 0, 3): 1 for doc_id in (0, 1, 2, None)}
    singletons = {(doc_id, doc_id, 0): 1 for doc_id in (3, 4, 5, 6, 20, None)}
    assert to_multiset(
        cluster_by_similarity(edge_case_df), "doc_id", "class_id", "n_links"
    ) == blank_docs | singletons | {(20, 20, 1): 2}
    deduplicated_df = keep_one_per_class(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (0, 3, 4, 5, 6, None)
    } | {(20,): 2}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_similarity(create_documents_df(spark, [])).isEmpty()
