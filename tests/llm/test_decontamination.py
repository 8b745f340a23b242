import random
import re

import pytest

from shelfcast import runtime
from shelfcast.llm.decontamination import (
    BLOOM_FILTER_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import row_multiset

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, 1 if item_tokens else 0)):
            ngram_index.setdefault(item_tokens[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_tokens) - length + 1):
                if doc_tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[doc_tokens[start : start + length]]
        yield doc_id, len(doc_tokens), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


@pytest.mark.parametrize(
    ("sieve_bytes", "broadcast"), [(BLOOM_FILTER_BYTES, "10m"), (8, "-1")]
)
def test_join_matches_brute_force_even_with_saturated_bloom_filter(
    spark, sieve_bytes, broadcast
):
    rng = random.Random(2)
    passages = [
        random_words(rng, n_words, "xb") for n_words in (40, 25, 11, 10, 9, 6, 5, 4, 2)
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        (20, items[0][1]),
        (1, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "Orphan"),
    ]
    items += [(23, "la " * 12), (1, "another text of item one")]
    rows = []
    for doc_id in range(150):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            start = rng.choice([0, 0, 1, 8])
            end = rng.choice([None, None, -1, 19])
            words += random_words(rng, rng.randint(0, 4)) + passage[start:end]
        rows.append(
            (doc_id, rng.choice([" ", ", ", "_\n"]).join(words).replace("e", "E"))
        )
    rows += [
        (200, None),
        (201, ""),
        (202, "la " * 9),
        (203, "la " * 30),
        (None, "an ORPHAN."),
    ]
    rows += [(204, items[3][1])] * 2 + [(204, items[3][1].upper()), (205, items[-1][1])]
    rows += [(206, f"{random_text(rng, 20_000)} {items[2][1]}")]
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        result = find_contamination(
            make_documents_df(spark, rows),
            make_documents_df(spark, items, ITEM_SCHEMA),
            sieve_bytes=sieve_bytes,
        ).collect()
    assert row_multiset(
        (*row[:3], tuple(row.item_ids)) for row in result
    ) == row_multiset(brute_force_overlaps(rows, items))
    spans = [tuple(span) for row in result if row.doc_id == 206 for span in row.spans]
    assert spans == [(20_000, 20_011)]


def test_drops_only_contaminated_rows(spark):
    clean = [
        (1, "fine"),
        (1, "fine"),
        (None, "fine too"),
        (3, None),
        (4, "what is"),
        (5, "six"),
    ]
    docs = make_documents_df(
        spark, [*clean, (1, "So: What is six?"), (None, "what is six")]
    )
    result = drop_contaminated(
        docs, make_documents_df(spark, [(0, "What is six?")], ITEM_SCHEMA)
    ).collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(clean)
    assert_extra_columns_preserved(result)
    assert (
        drop_contaminated(docs, make_documents_df(spark, [], ITEM_SCHEMA)).count()
        == len(clean) + 2
    )
