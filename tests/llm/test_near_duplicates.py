"""Test SetSketch registers, and check near-duplicate groups against an all-pairs comparison."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import set_links
from forecourt.llm.batches import Ragged
from forecourt.llm.hashing import mix64, build_shingle_sets
from forecourt.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from forecourt.llm.set_sketch import SketchPairs, merge_sketches, sketch_sets
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows


def sketches_of_ranges(
    start: int, stop: int, count: int, n_registers: int = 175
) -> np.ndarray:
    """Sketch ``count`` disjoint sets, each ``range(start, stop)`` at a different offset."""
    elements = np.arange(count)[:, None] * 10**6 + np.arange(start, stop)
    hashes = mix64(elements.reshape(-1).astype(np.uint64))
    return sketch_sets(Ragged.from_lengths(hashes, [stop - start] * count), n_registers)


@settings(max_examples=200)
@given(
    st.lists(st.text("aAbÉé \t\n\x00\xa0", max_size=40), max_size=6), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row)
        for row in build_shingle_sets(pa.array(texts, pa.string()), width).rows()
    ]
    unhashed = [brute_force.shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_merged_sketches_equal_sketch_of_union():
    merged = merge_sketches(
        sketches_of_ranges(0, 3, 20), sketches_of_ranges(2, 900, 20)
    )
    assert (merged == sketches_of_ranges(0, 900, 20)).all()
    assert not sketches_of_ranges(0, 0, 1).any()


@pytest.mark.parametrize(
    ("first", "shift", "second"), [(9, 1, 9), (900, 100, 900), (500, 0, 400)]
)
def test_register_match_rate_approximates_jaccard_similarity(first, shift, second):
    a = sketches_of_ranges(0, first, 500)
    b = sketches_of_ranges(shift, shift + second, 500)
    assert (a == b).mean() == pytest.approx(0.8, abs=0.01)
    bands = (a == b).reshape(500, 35, 5).all(axis=2)
    assert bands.mean() == pytest.approx(0.8**5, abs=0.015) and bands.any(axis=1).all()

    pairs = SketchPairs.compare(a, b, np.full(500, first), np.full(500, second))
    assert pairs.estimate().mean() == pytest.approx(0.8, abs=0.01)
    assert pairs.estimate().std() <= 1.01 * (a == b).mean(axis=1).std()
    assert pairs.may_reach(0.8, 1e-6).all()


def test_estimate_prunes_dissimilar_pairs():
    a = sketches_of_ranges(0, 700, 200)
    b = sketches_of_ranges(300, 1000, 200)
    sizes = [700] * 200
    assert (
        not SketchPairs.compare(a, b, np.array(sizes), sizes).may_reach(0.8, 1e-6).any()
    )


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_all_pairs_comparison(spark, width):
    original = generate_text(100, 150)
    passage = generate_text(101, 100)
    distinct = list(map(str, range(200)))
    texts = [
        # Variants near the similarity threshold; the original is excluded.
        *(apply_random_edits(original, seed, 1 + seed % 5) for seed in range(120)),
        *(f"{passage} {generate_text(200 + seed, 40)}" for seed in range(60)),
        *[generate_text(102, 30).upper(), generate_text(102, 30)] * 30,
        # A transitive chain whose first and last documents share no shingles.
        *(
            " ".join(f"w{n}" for n in range(start, start + 60))
            for start in range(0, 80, 4)
        ),
        # Sharing 80 of 100 shingles meets the threshold; sharing 79 does not.
        *(
            " ".join(distinct[a : b + width - 1])
            for a, b in [(0, 100), (0, 80), (21, 100)]
        ),
    ]
    rows = [*make_edge_case_corpus(), *enumerate(texts, 1000)]
    df = with_conflicting_columns(
        documents(spark, rows + rows[:9]), "n_shingles kept component a bucket"
    )
    result = find_near_duplicate_groups(df, SimilarityConfig(width))

    sets = {doc_id: brute_force.shingles(text, width) for doc_id, text in rows}
    roots = brute_force.components(sets)
    assert to_sorted_rows(result) == [
        (n, len(sets[n]), roots[n], n == roots[n]) for n in sorted(sets)
    ]
    last_id = rows[-1][0]
    assert (roots[last_id - 1], roots[last_id]) == (last_id - 2, last_id)


def test_exact_search_preserves_components_with_small_tiles(spark):
    texts = [
        apply_random_edits(generate_text(7, 90), seed, 1 + seed % 3)
        for seed in range(70)
    ]
    sets = {
        n: {hash(s) for s in brute_force.shingles(text, 4)}
        for n, text in enumerate(texts)
    }
    rows = [(n, n, len(shingles), sorted(shingles)) for n, shingles in sets.items()]
    df = create_df(
        spark,
        "doc_id long, component long, n_shingles long, shingles array<long>",
        rows,
    )
    with patch.multiple(set_links, _TILE_ELEMENTS=5000, _MATRIX_COLUMNS=16):
        edges = to_sorted_rows(set_links.link_components(df, 80))

    incident_edges = {n: {edge for edge in edges if n in edge} for n in sets}
    expected = brute_force.components(sets)
    assert brute_force.components(incident_edges, percent=0) == expected
    assert 1 < len(set(expected.values())) < len(sets)


@pytest.mark.parametrize("rows", [[], [(None, "no id")]])
def test_returns_no_groups_for_empty_input_or_null_ids(spark, rows):
    assert to_sorted_rows(find_near_duplicate_groups(documents(spark, rows))) == []
