import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.frames import get_tokenizer_path
from tallyhouse.llm.lexicon import Transducer, compile_transducer
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts

LONG_TEXTS = [
    generate_text(0, 30_000),
    "a" * 20_001,
    generate_text(1, 3000, "ru").replace(" ", ""),
]


def build_transducer(folder, entries):
    (folder / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(folder / "lexicon"))


def test_transducer_accepts_only_lexicon_words(tmp_path):
    entries = {
        "tap": [1, 9],
        "taps": [1, 8],
        "top": [2, 9],
        "tops": [2, 8],
        "é": [3, 3, 3],
    }
    words = ["ta", *entries, "tapss", "z"]
    in_lexicon, ids = build_transducer(tmp_path, entries).translate(pa.array(words))
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())


def test_transducer_shares_states_for_suffixes_with_same_ids(tmp_path):
    entries = {
        f"{letter}ing": [token_id, 99] for token_id, letter in enumerate("dkprsw")
    }
    assert build_transducer(tmp_path, entries).state_count == len("sing") + 2


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("ab'sT1 .\n\xa0é́İΣ<|>"), max_size=5))
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library_ids, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


def test_encode_matches_reference_for_latin_chars_in_varied_contexts(
    vocabulary, library_ids
):
    texts = [f"{c} a{c}a 1{c}1 .{c}. '{c} {c}{c}" for c in map(chr, range(0x400))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_round_trip_handles_edge_cases_long_texts_and_duplicates(
    spark, vocabulary, library, library_ids, lexicon_words
):
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (3, "one"), (None, "no id")]
    docs_df = create_test_df(spark, rows).withColumnRenamed("count", "IDS")
    lexicon = bpe.build_lexicon(docs_df, vocabulary, lexicon_words)
    expected = [
        (doc_id, ids := library_ids(text), library.decode(ids, False), "extra")
        for doc_id, text in rows
    ]
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary, lexicon), vocabulary)
    for result_df in (bpe.round_trip(docs_df, vocabulary, lexicon), decoded_df):
        assert_same_rows(result_df.select("doc_id", "ids", "decoded", "row"), expected)


def test_lexicon_contains_most_frequent_words(spark, vocabulary):
    docs_df = create_test_df(
        spark, enumerate(["Often often, OFTEN.", "twice once twice"])
    )
    lexicon = Transducer(
        SparkFiles.get(bpe.build_lexicon(docs_df, vocabulary, max_words=2))
    )
    in_lexicon, _ = lexicon.translate(pa.array(["often", "twice", "once"]))
    assert in_lexicon.tolist() == [True, True, False]


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    encoded_df = create_test_df(
        spark,
        [(1, None), (2, [0, None, -5, 10**12, 1])],
        "doc_id long, ids array<long>",
    )
    decoded_df = bpe.decode(encoded_df, vocabulary).select("doc_id", "decoded")
    assert_same_rows(decoded_df, [(1, ""), (2, '! "')])


def test_round_trip_handles_empty_input(spark, vocabulary):
    docs_df = create_test_df(spark, [])
    assert (
        bpe.round_trip(
            docs_df, vocabulary, bpe.build_lexicon(docs_df, vocabulary)
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


def test_token_digests_match_reference(spark, corpus_dir, library, library_ids):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids_by_doc = {
        doc_id: library_ids(text) for doc_id, text in read_texts(corpus_dir).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids, False)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.token_digests(spark, corpus_dir), expected)
