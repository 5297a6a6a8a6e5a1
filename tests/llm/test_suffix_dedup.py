import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries, suffix_dedup
from tallyhouse.llm.segments import find_shared_segments
from tallyhouse.llm.suffix_array import SuffixArray
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts


def brute_force_dedup(rows, window):
    """Yield (doc_id, byte count, removed spans, kept bytes, kept text without partial characters)."""
    encoded = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(d[pos : pos + window]) for pos in range(len(d) - window + 1)]
        for d in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, text), data, doc_hashes in zip(
        rows, encoded, window_hashes, strict=True
    ):
        keep_mask = bytearray(b"\1" * len(data))
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            keep_mask[pos : pos + window] = bytes(window)
        kept_bytes = bytes(compress(data, keep_mask))
        removed_spans = [m.span() for m in re.finditer(b"\0+", keep_mask)]
        fragments = (
            data[slice(*m.span())].decode(errors="ignore")
            for m in re.finditer(b"\1+", keep_mask)
        )
        yield doc_id, len(data), removed_spans, kept_bytes, text and "".join(fragments)


def run_suffix_dedup(spark, rows, *args):
    result_df = suffix_dedup.remove_repeats(create_test_df(spark, rows), *args)
    return result_df.select(
        "doc_id", "n_bytes", "removed", "kept_bytes", "text"
    ).collect()


def generate_overlapping_rows(window):
    """Generate shared passages, near-duplicates, periodic text and repeats near the window size."""
    rng = random.Random(window)
    passage = generate_text("passage", window, "de")
    texts = [
        f"{generate_text(n, 9)}{passage[rng.randrange(40) :]}{generate_text(-n, 9)}"
        for n in range(40)
    ]
    texts += [
        passage[:pos] + "?" + passage[pos:]
        for pos in rng.sample(range(len(passage)), 20)
    ]
    texts += [
        unit * (window + extra) for unit, extra in [("x", 0), ("y", 1), ("ab ", 500)]
    ]
    for length in (window - 1, window, window + 1):
        shared = generate_text(length, window)[:length]
        texts += [f"1{shared}2", f"3{shared}4"]
    texts += [
        "".join(rng.choices("pq", k=3000)),
        f"é{'z' * (window - 2)}é",
        f"©{'z' * (window - 2)}è",
    ]
    return list(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=12), st.integers(1, 2), min_size=1
    )
)
def test_suffix_array_finds_all_occurrences_of_each_maximal_repeat(counts):
    strings = list(counts)
    occurrences_by_substring = defaultdict(list)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 2, len(string) + 1):
                context = string[:start][-1:], string[end : end + 1]
                occurrences_by_substring[string[start:end]] += [
                    (string_index, start, *context)
                ] * counts[string]

    def is_diverse(adjacent_chars):
        return len(adjacent_chars) > 1 and (
            len(set(adjacent_chars)) > 1 or "" in adjacent_chars
        )

    expected = [
        (len(substring), sorted({occurrence[:2] for occurrence in occurrences}))
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            is_diverse([occurrence[side] for occurrence in occurrences])
            for side in (2, 3)
        )
    ]
    suffix_counts = np.array([len(string) - 1 for string in strings])
    suffix_array = SuffixArray(
        pa.array(strings), np.array(list(counts.values())), suffix_counts
    )
    actual = [
        (
            length,
            sorted(
                zip(
                    suffix_array.string[begin:end],
                    suffix_array.offset[begin:end],
                    strict=True,
                )
            ),
        )
        for begin, end, length in suffix_array.maximal_repeats(2)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("window", "bucket_segments"), [(200, 512), (200, 1), (16, 3)])
def test_removes_overlapping_repeats(spark, window, bucket_segments):
    rows = generate_overlapping_rows(window)
    assert_same_rows(
        run_suffix_dedup(spark, rows, window, bucket_segments),
        brute_force_dedup(rows, window),
    )


def test_high_frequency_passage_does_not_skew_buckets(spark):
    rows = [
        (n, f"{generate_text(n)} {generate_text('passage')} {generate_text(-n)}")
        for n in range(1, 300)
    ]
    segments_df = find_shared_segments(
        create_test_df(spark, rows), 200, bucket_segments=10
    )
    bucket_sizes_df = segments_df.groupBy("bucket").agg(
        F.count_distinct("content").alias("contents")
    )
    assert bucket_sizes_df.agg(F.max("contents")).first()[0] <= 10


def test_duplicates_in_oversized_bucket_are_split_only_once(spark):
    texts = [f"{n:03d}{generate_text('passage', 200)[:220]}{n:03d}" for n in range(4)]
    rows = list(enumerate(texts * 50))
    assert find_shared_segments(
        create_test_df(spark, rows), 200, bucket_segments=1
    ).count() < 4 * len(rows)


def test_joins_each_repeat_once_across_bucket_splits(spark, monkeypatch):
    keys_per_join = []
    original_lookup = suffix_dedup.lookup

    def lookup_spy(occurrences_df, repeats_df, keys):
        keys_per_join.append(repeats_df.select(keys).collect())
        return original_lookup(occurrences_df, repeats_df, keys)

    monkeypatch.setattr(suffix_dedup, "lookup", lookup_spy)
    rows = generate_overlapping_rows(24)
    assert_same_rows(run_suffix_dedup(spark, rows, 24, 1), brute_force_dedup(rows, 24))
    assert len(keys_per_join) == 3
    assert set(
        Counter(key for join_keys in keys_per_join for key in join_keys).values()
    ) == {1}


def test_handles_edge_cases_long_text_and_duplicates(spark, as_if_large):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                f"{generate_text(0, 150_000)} {generate_text(0, 20_000)}",
            ]
        )
    )
    rows += [(50, generate_text(1))] * 20 + [
        (50, generate_text(2)),
        (None, generate_text(3)),
        (None, f"{generate_text(3)}, longer"),
    ]
    assert_same_rows(run_suffix_dedup(spark, rows), brute_force_dedup(rows, 200))


def test_groups_are_maximal_and_list_every_occurrence(spark):
    texts = {doc_id: text.encode() for doc_id, text in generate_overlapping_rows(24)}
    groups = defaultdict(set)
    for row in suffix_dedup.find_repeat_groups(
        create_test_df(spark, generate_overlapping_rows(24)), 24
    ).collect():
        content = texts[row.doc_id][row.start : row.start + row.length]
        groups[row.repeat_id, content].add((row.doc_id, row.start))
    assert len(dict(groups.keys())) == len(groups) > 0
    for (_, content), occurrences in groups.items():
        pattern = re.compile(b"(?=" + re.escape(content) + b")")
        assert occurrences == {
            (doc_id, m.start())
            for doc_id, text in texts.items()
            for m in pattern.finditer(text)
        }
        assert len(occurrences) > 1
        prev_bytes = [texts[doc_id][:start][-1:] for doc_id, start in occurrences]
        next_bytes = [
            texts[doc_id][start + len(content) :][:1] for doc_id, start in occurrences
        ]
        assert all(
            len(set(side)) > 1 or b"" in side for side in (prev_bytes, next_bytes)
        )
    assert len({content for _, content in groups}) == len(groups)

    def iter_windows(data):
        return (data[pos : pos + 24] for pos in range(len(data) - 23))

    counts = Counter(window for text in texts.values() for window in iter_windows(text))
    actual_counts = {
        (window, len(matches))
        for (_, data), matches in groups.items()
        for window in iter_windows(data)
    }
    assert {item for item in counts.items() if item[1] > 1} <= actual_counts


def test_long_passage_forms_single_group(spark):
    passage = generate_text(0, 2000)
    short_passage = generate_text(1, 100)
    rows = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2{short_passage}"),
        (3, f"{short_passage}3"),
    ]
    groups_df = suffix_dedup.find_repeat_groups(create_test_df(spark, rows)).select(
        "length", "doc_id", "start"
    )
    long_len = len(passage)
    short_len = len(short_passage)
    assert_same_rows(
        groups_df,
        [
            (long_len, 1, 1),
            (long_len, 2, 2),
            (short_len, 2, long_len + 3),
            (short_len, 3, 0),
        ],
    )


def test_nested_repeat_does_not_split_enclosing_passage(spark):
    quotation = generate_text("quotation", 300, "ru")
    passage = f"{generate_text(0)}<{quotation}>{generate_text(1)}"
    rows = [
        (1, passage),
        (None, f"é{passage}2"),
        (3, f"3{quotation}3"),
        (4, None),
        (5, ""),
    ]
    groups_df = suffix_dedup.find_repeat_groups(create_test_df(spark, rows)).select(
        "length", "doc_id", "start"
    )
    passage_len = len(passage.encode())
    quote_len = len(quotation.encode())
    quote_start = len(generate_text(0)) + 1
    quote_rows = [
        (quote_len, 1, quote_start),
        (quote_len, None, quote_start + 2),
        (quote_len, 3, 1),
    ]
    assert_same_rows(
        groups_df, [(passage_len, 1, 0), (passage_len, None, 2), *quote_rows]
    )


def test_handles_empty_input(spark):
    assert run_suffix_dedup(spark, []) == []
    assert suffix_dedup.find_repeat_groups(create_test_df(spark, [])).collect() == []


def test_corpus_digests_match_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes, _ in brute_force_dedup(
            read_texts(corpus_dir).items(), 200
        )
    ]
    assert_same_rows(queries.removed_repeats(spark, corpus_dir), expected)
