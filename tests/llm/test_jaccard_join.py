import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import runtime
from shelfcast.llm import set_trie
from shelfcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import row_multiset


def brute_force_jaccard(rows, width, threshold):
    """Yield each row's ID, shingle count, component ID and link count by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n_shingles = max(len(words) - width + 1, 1 if words else 0)
        shingle_sets.append({tuple(words[i : i + width]) for i in range(n_shingles)})

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= threshold * (len(a) + len(b) - overlap)

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    for start, (doc_id, _) in enumerate(rows):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        member_ids = [rows[i][0] for i in visited if rows[i][0] is not None]
        yield doc_id, len(shingle_sets[start]), min(member_ids, default=None), len(
            neighbors[start]
        )


def make_edge_case_corpus():
    rng = random.Random(1)
    texts = []
    for length, n_copies in ((60, 70), (200, 12), (12, 8)):
        base_words = random_words(rng, length)
        for _ in range(n_copies):
            edited_words = list(base_words)
            for _ in range(rng.randint(0, 3)):
                edited_words[rng.randrange(length)] = rng.choice(
                    ["x", "y", str(rng.random())]
                )
            texts.append(" ".join(edited_words))
    window_words = random_words(rng, 200)
    boilerplate = random_text(rng, 30)
    long_text = random_text(rng, 60_000)
    texts += [" ".join(window_words[i : i + 60]) for i in range(0, 140, 7)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 12))}" for _ in range(40)
    ]
    texts += [
        long_text,
        f"{long_text[:200_000]} edit {long_text[200_000:]}",
        long_text[:200_000],
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i j"]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, "one two"),
        (None, "no id"),
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
    ]
    return [*enumerate(texts), *id_edge_cases, (-5, "the same id again")]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets", "broadcast"),
    [(5, 0.75, 1024, "10m"), (3, 0.5, 16, "-1")],
)
def test_jaccard_join_matches_brute_force(
    spark, width, threshold, block_sets, broadcast
):
    rows = make_edge_case_corpus()
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        actual = jaccard_join(
            make_documents_df(spark, rows), width, threshold, block_sets
        ).collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        brute_force_jaccard(rows, width, Fraction(threshold))
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_components_are_complete_when_already_connected_pairs_are_skipped(spark):
    rows = make_edge_case_corpus()
    actual = jaccard_join(
        make_documents_df(spark, rows), block_sets=3, count_links=False
    ).collect()
    expected = brute_force_jaccard(rows, 5, Fraction(3, 4))
    assert row_multiset(row[:3] for row in actual) == row_multiset(
        row[:3] for row in expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert row_multiset(row[:2] for row in deduplicated) == row_multiset(
        [(1, "A b"), (None, "c"), (4, None), (5, "")]
    )
    assert_extra_columns_preserved(deduplicated)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 29), max_size=8), st.integers(0, 4)),
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_trie_finds_each_pair_at_its_first_common_token(variants, threshold):
    weights = np.arange(30) % 3 + 1
    token_sets = [np.array(sorted(set(range(30)) - missing)) for missing, _ in variants]
    sizes = np.array(
        [
            weights[tokens].sum() + extra
            for tokens, (_, extra) in zip(token_sets, variants)
        ]
    )
    token_mask = np.arange(30) % 2 == 0
    set_indices = np.arange(len(token_sets))
    expected = []
    for a, b in np.ndindex(len(token_sets), len(token_sets)):
        common_tokens = np.intersect1d(token_sets[a], token_sets[b])
        overlap = int(weights[common_tokens].sum())
        if (
            overlap >= threshold * int(sizes[a] + sizes[b] - overlap)
            and token_mask[common_tokens[0]]
        ):
            expected.append((a, b))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "MAX_TABLE_CELLS", 150)
        trie = set_trie.SetTrie(token_sets, sizes, weights, set_indices)
        actual = [
            (a, b)
            for a, matches in trie.search(set_indices, threshold, token_mask)
            for b in matches
        ]
    assert sorted(actual) == expected
