import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    for (doc_id, _), value in zip(rows, fingerprints, strict=True):
        member_ids = (
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in components[value]
        )
        yield doc_id, value, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "crowded_above"), [(1, 999), (2, 999), (2, 3), (3, 9), (4, 999)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, crowded_above
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [0, 1, 20, 21, 31, 32, 33, 42, 43, 62, 63]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 5)))
        for _ in range(250)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    actual_pairs = simhash.find_similar_fingerprints(
        fingerprints_df, distance, crowded_above
    ).collect()
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert set(map(frozenset, actual_pairs)) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


@pytest.fixture(scope="module")
def rows():
    original = generate_text(0, 1500)
    near_duplicates = [f"{original} {generate_text(n, n)}" for n in range(1, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        original,
        original.upper(),
        *near_duplicates,
    ]
    return [
        *enumerate(texts),
        *[(3, "one")] * 20,
        (None, "one"),
        (None, "no id"),
        (4, "other"),
    ]


def test_handles_edge_cases_long_text_and_duplicates(spark, rows):
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_same_rows(
        simhash.near_duplicate_groups(create_test_df(spark, rows)), expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, rows):
    representatives = {
        row
        for row, assignment in zip(rows, reference_groups(rows), strict=True)
        if row[0] == assignment[2]
    }
    docs_df = create_test_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), representatives)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(create_test_df(spark, [])).collect() == []


def test_corpus_groups_match_reference(spark, corpus_dir):
    groups = reference_groups(list(read_texts(corpus_dir).items()))
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)
