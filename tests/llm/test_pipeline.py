import struct

import pytest

import corpus_pipeline
from tallyhouse.llm import suffix_dedup
from tallyhouse.llm.frames import settle
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_test_df,
    generate_text,
    write_documents,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text("footer", 8)
PASSAGE = generate_text("passage", 70)
ESSAY = generate_text("essay", 20_000)
CLEAN_TEXTS = {n: generate_text(n, lang="es" if n % 2 else "en") for n in range(20)}

# doc_id -> (input text, expected output text or the name of the stage that should drop it).
INJECTED_CASES = {
    20: (None, "language_id"),
    21: ("", "language_id"),
    22: ("123 456", "language_id"),
    23: (f"{generate_text(23)}\n{FOOTER}", f"{generate_text(23)}\n{FOOTER}"),
    24: (f"{generate_text(24)}\n{FOOTER}!", generate_text(24)),
    25: (CLEAN_TEXTS[0], "line_dedup"),
    26: (ESSAY, ESSAY),
    27: (f"{ESSAY} thing", "simhash_near_dedup"),
    28: (f"{generate_text(28)}:{PASSAGE}", f"{generate_text(28)}:"),
    29: (PASSAGE, "suffix_array_dedup"),
}
ROWS = [
    *(
        (doc_id, text, "es" if doc_id % 2 else "en")
        for doc_id, text in CLEAN_TEXTS.items()
    ),
    *((doc_id, text, None) for doc_id, (text, _) in INJECTED_CASES.items()),
    (2, CLEAN_TEXTS[2], "en"),
    (None, generate_text("no id"), None),
]
EXPECTED_TEXTS = {
    **CLEAN_TEXTS,
    **{
        doc_id: outcome
        for doc_id, (_, outcome) in INJECTED_CASES.items()
        if outcome not in dict(corpus_pipeline.STAGES)
    },
    None: generate_text("no id"),
}


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark):
    rows = [(*row, None, None) for row in ROWS]
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = settle(stage(spark, create_test_df(spark, rows, SCHEMA), "unused"))
        assert result_df.columns == DOCUMENT_SCHEMA.names
        input_ids, rows = {row[0] for row in rows}, result_df.collect()
        dropped_ids = input_ids - {row.doc_id for row in rows}
        assert dropped_ids == {
            doc_id
            for doc_id, (_, outcome) in INJECTED_CASES.items()
            if outcome == stage_name
        }
    assert_same_rows([row[:2] for row in rows], EXPECTED_TEXTS.items())
    assert all(row.n_chars == len(row.text) and row.lang for row in rows)


def test_high_frequency_passage_joins_each_repeat_once(spark, monkeypatch):
    keys_per_join = []
    original_lookup = suffix_dedup.lookup

    def lookup_spy(occurrences_df, repeats_df, keys):
        keys_per_join.append(set(repeats_df.select(keys).collect()))
        return original_lookup(occurrences_df, repeats_df, keys)

    monkeypatch.setattr(suffix_dedup, "lookup", lookup_spy)
    delimiters = {doc_id: chr(0x4E00 + doc_id) for doc_id in range(700)}
    rows = [
        (doc_id, f"{delimiter}{PASSAGE}{delimiter}", "en", None, None)
        for doc_id, delimiter in delimiters.items()
    ]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, create_test_df(spark, rows, SCHEMA), "unused"
    )
    assert result_df.isEmpty()
    assert len(keys_per_join) > 1
    assert sum(map(len, keys_per_join)) == len(set().union(*keys_per_join))


@pytest.mark.usefixtures("losing_shuffle_output")
@pytest.mark.parametrize(
    ("rows", "left"), [(ROWS, EXPECTED_TEXTS), ([], {})], ids=["planted", "empty"]
)
def test_packed_sequences_contain_all_retained_text(
    spark, tmp_path, library_ids, rows, left
):
    pieces = (
        corpus_pipeline.run(spark, write_documents(tmp_path, rows))
        .orderBy("piece")
        .collect()
    )
    token_ids_by_doc = {}
    for row in pieces:
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            struct.unpack(f"<{row.length}I", row.ids)
        )
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in left.items()
    }
    assert all(row.offset + row.length <= 4096 for row in pieces)
