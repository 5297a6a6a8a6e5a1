"""Byte-pair encoding (BPE) and decoding of a corpus, using a lexicon of its frequent words.

Spark computes word counts over the corpus. Frequent words and their token ids are compiled into a
minimal transducer that every executor memory-maps. Other words fall back to exact BPE merges, so
the lexicon never affects the output: token ids match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    BLOCK_BYTES,
    to_list_array,
    block_slices,
    flat_map,
    merge_by_mask,
    lengths_to_offsets,
    split_words,
)
from tallyhouse.llm.frames import (
    apply_in_blocks,
    settle,
    get_tokenizer_path,
    with_struct_fields,
)
from tallyhouse.llm.lexicon import Transducer, compile_transducer
from tallyhouse.llm.merges import Merges
from tallyhouse.operators.ordering import number_rows
from tallyhouse.scratch import distribute_file

# Printable Latin characters. Any sequence of them is already NFC-normalized, their lowercasing is
# context-independent, and their character classes are stable across recent Unicode versions.
_LATIN_PATTERN = r"^[\x21-\x7E\x{A1}-\x{24F}]+$"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_MAX_LEXICON_WORD_LENGTH = 64


class Vocabulary:
    """A lowercasing, byte-level BPE vocabulary with an end-of-word suffix.

    Loaded from a ``tokenizers`` file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    Executors do not need a copy of the file.
    """

    def __init__(self, path: str | None = None):
        path = path or get_tokenizer_path("word_bpe_49k.json")
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        if (
            not model.get("end_of_word_suffix")
            or normalizers != _NORMALIZERS
            or spec["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )
        self._pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._merges = Merges(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._any_special = "|".join(map(regex.escape, self._special)) or r"[^\s\S]"
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(
        self, texts: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Tokens never span whitespace, so each distinct whitespace-delimited chunk is encoded once.
        """
        encode_words = partial(self.encode_words, lexicon=lexicon)
        return flat_map(
            split_words(texts),
            lambda chunks: flat_map(self._words_of(chunks), encode_words),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    def encode_words(
        self, words: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        if lexicon:
            in_lexicon, ids = lexicon.translate(words)
            return merge_by_mask(
                in_lexicon, ids, self.encode_words(words.filter(~in_lexicon))
            )
        special_indices = pc.index_in(words, pa.array(list(self._special), pa.string()))
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        merged_ids = self._merges.apply(words.filter(~is_special))
        return merge_by_mask(
            is_special, ids.take(special_indices.drop_null()), merged_ids
        )

    def count_words(self, texts: pa.Array) -> pa.RecordBatch:
        chunks, counts = split_words(texts).values.value_counts().flatten()
        words = self._words_of(chunks)
        weights = counts.take(pc.list_parent_indices(words)).to_numpy()
        dict_encoded = words.values.dictionary_encode()
        totals = np.bincount(dict_encoded.indices.to_numpy(), weights).astype(np.int64)
        return pa.record_batch({"word": dict_encoded.dictionary, "count": totals})

    def _words_of(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize each chunk into words and special tokens."""
        is_latin = pc.and_not(
            pc.match_substring_regex(chunks, _LATIN_PATTERN),
            pc.match_substring_regex(chunks, self._any_special),
        ).to_numpy(zero_copy_only=False)
        return merge_by_mask(
            is_latin,
            self._latin_words(chunks.filter(is_latin)),
            self._any_words(chunks.filter(~is_latin)),
        )

    def _latin_words(self, chunks: pa.Array) -> pa.ListArray:
        joined_text = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            regex.findall(f"\n|{self._pattern}", joined_text), pa.string()
        )
        is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(is_newline) - np.arange(len(chunks))
        return to_list_array(matches.filter(~is_newline), np.append(0, end_offsets))

    def _any_words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize with ``tokenizers``, since non-Latin words depend on its Unicode tables."""
        normalizers = tokenizers.normalizers
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self._pattern), "removed", True
        )
        special_token_pattern = regex.compile(f"({self._any_special})")

        def pre_tokenize(chunk: str) -> Iterator[str]:
            for part in special_token_pattern.split(chunk):
                if part in self._special:
                    yield part
                else:
                    splits = pre_tokenizer.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                    yield from (word for word, _ in splits)

        return pa.array(
            [list(pre_tokenize(chunk)) for chunk in chunks.to_pylist()],
            pa.list_(pa.string()),
        )


def word_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the texts and return each distinct ``word`` with its ``count``."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                yield vocabulary.count_words(batch["text"][block])

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition_words, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile a lexicon of the ``max_words`` most frequent words and distribute it to executors.

    Returns the lexicon's name, which is valid for the lifetime of the application. A corpus with
    no words produces an empty lexicon.
    """
    counts_df = word_counts(docs, vocabulary).filter(
        F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH
    )
    # Avoid orderBy().limit(), which would send max_words rows from every partition to one task.
    ranked_df = number_rows(settle(counts_df), "place", [F.desc("count"), "word"])
    words = (
        ranked_df.filter(F.col("place") <= max_words).toArrow()["word"].combine_chunks()
    )
    entries = zip(
        words.to_pylist(), vocabulary.encode_words(words).to_pylist(), strict=True
    )
    return distribute_file(
        docs.sparkSession, "lexicon", compile_transducer(dict(entries))
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon: str | None = None
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each row's full ``text``.

    Null or blank text produces an empty array. No special tokens are inserted, but any that appear
    literally in the text map to their ids. Rows are encoded independently, with no truncation or
    deduplication.
    """

    def encode_block(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, _load_transducer(lexicon))

    return docs.withColumn(
        "ids", apply_in_blocks(encode_block, F.col("text"), "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of space-separated tokens, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    ids = F.col("ids").try_cast("array<int>")
    return df.withColumn("decoded", apply_in_blocks(vocabulary.decode, ids, "string"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon: str | None = None
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def round_trip_block(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, _load_transducer(lexicon))
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    # Use smaller blocks: the ids and decoded text together are four times the input size.
    result_struct = apply_in_blocks(
        round_trip_block,
        F.col("text"),
        "ids array<int>, decoded string",
        BLOCK_BYTES // 2,
    )
    return with_struct_fields(docs, result_struct)


def _load_transducer(lexicon: str | None) -> Transducer | None:
    return Transducer(SparkFiles.get(lexicon)) if lexicon else None
