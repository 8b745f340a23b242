import random
import re

import pyarrow as pa
import pytest

from shelfcast.llm.line_dedup import _winnow, remove_repeated_lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)
from tests.support import row_multiset


def brute_force_line_dedup(rows, min_lines, min_bytes):
    """Remove every previously seen run of lines that meets `min_lines` or `min_bytes`."""
    seen_runs = set()
    for doc_id, text in rows:
        lines = list(re.finditer(r"([^\r\n]+)[\r\n]*", text))
        duplicate_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line[1].encode() for line in lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_bytes
                ):
                    duplicate_indices.update(range(start, end))
                seen_runs.add(run)
        prefix = text[: lines[0].start()] if lines else text
        yield doc_id, prefix + "".join(
            line[0] for i, line in enumerate(lines) if i not in duplicate_indices
        )


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(3, 50), (5, 10_000)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        *(random_text(rng, n_words, "xb") for n_words in (1, 1, 2, 3, 4, 12)),
    ]
    rows = []
    for doc_id in range(120):
        lines = [
            rng.choice(common_lines) if rng.random() < 0.85 else random_text(rng, 4)
            for _ in range(rng.randint(0, 16))
        ]
        rows.append((doc_id, rng.choice(["\n", "\r\n"]).join(lines)))
    actual = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines, min_bytes
    ).collect()
    assert (
        row_multiset(row[:2] for row in actual)
        == row_multiset(brute_force_line_dedup(rows, min_lines, min_bytes))
        != row_multiset(rows)
    )


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    tail = "\n".join(long_text.split("\n")[-3:])
    cases = [
        (1, "a\nb\nc", "a\nb\nc"),
        (1, "a\nb\nc", "a\nb\nc"),
        (2, "é\na\n\nb\nc\nz", "é\nz"),
        (None, "a\nb\nc", ""),
        (3, "a\nb", "a\nb"),
        (4, None, None),
        (5, "", ""),
        (6, long_text, long_text),
        (7, f"start\n{tail}", "start\n"),
        (8, long_text, ""),
    ]
    actual = remove_repeated_lines(
        make_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert [
        tuple(span) for row in actual if row.doc_id == 2 for span in row.removed
    ] == [(3, 10)]
    assert_extra_columns_preserved(actual, replaced=("removed",))


def test_winnowing_has_expected_fingerprint_density():
    text = "\n".join(map(str, range(5000))).encode()
    [winnowed] = _winnow([pa.record_batch({"row_key": [0], "text": [text]})], 9, 10_000)
    assert len(winnowed["fingerprints"][0]) / 5000 == pytest.approx(
        2 / (9 + 1), rel=0.1
    )
