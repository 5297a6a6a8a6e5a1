"""Exact and near-duplicate line removal using only built-in Spark functions.

Identical lines are first deduplicated to their earliest occurrence. The distinct lines then go
through a deletion-neighbourhood join: each emits a hashed join key for every variant within the
maximum edit distance, and the resulting candidate pairs are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    WORD_PATTERN,
    common_prefix_length,
    materialize_and_cleanup,
    document_key,
    let,
    settle,
    unpack_row,
    pack_row,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.spreading import across_tasks

# Placeholder for a substituted character. It cannot occur within a line.
_GAP_MARKER = "\n"
_BLOCK_CHARS = 32
_LINE_HASH_COLUMNS = ["hash_1", "hash_2"]


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from ``text``.

    Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line numbers),
    overwriting any columns with those names. All rows and other columns are preserved. Null text
    stays null and has zero lines; text with all its lines removed becomes an empty string.
    """

    def collect_dropped_lines() -> DataFrame:
        duplicates_by_doc = find_repeated_lines(docs, max_edits, min_chars).groupBy(
            "document"
        )
        return duplicates_by_doc.agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )

    dropped = materialize_and_cleanup(docs.sparkSession, collect_dropped_lines)
    keyed_docs = docs.select(pack_row(), document_key().alias("document"))
    text = F.col("row.text")
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    lines = F.split(text, "\n")
    return unpack_row(
        keyed_docs.join(dropped, "document", "left"),
        {
            "text": F.when(F.isnull("dropped"), text).otherwise(
                let(lines, rebuild_text)
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "dropped_lines": dropped_indices,
        },
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return the ``document`` and ``line_no`` of each line that matches an earlier input line.

    Lines match if they are equal, or if both have at least ``min_chars`` characters and their
    Levenshtein distance is at most ``max_edits``. Blank lines never match. A line of n characters
    has about (2n) ** max_edits variants, so keep ``max_edits`` small.

    Lines are ordered by ``doc_id`` (nulls last), then by line number. Different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document.
    """
    lines = docs.select(
        document_key().alias("document"), F.split("text", "\n").alias("lines")
    ).select("document", F.posexplode_outer("lines").alias("line_no", "line"))
    occurrences = settle(
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("chars", F.length("line"))
        .select(
            F.struct("document", "line_no").alias("place"),
            F.xxhash64("line").alias("hash_1"),
            F.xxhash64("chars", "line").alias("hash_2"),
            F.when(F.col("chars") >= min_chars, _segment_hashes(max_edits)).alias(
                "parts"
            ),
        )
    )
    distinct_lines = settle(
        occurrences.groupBy(_LINE_HASH_COLUMNS).agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("parts").alias("parts"),
        )
    )
    duplicate_keys = distinct_lines.filter(F.col("copies") > 1).select(
        *_LINE_HASH_COLUMNS, "first"
    )
    matches = lookup(occurrences.drop("parts"), duplicate_keys, _LINE_HASH_COLUMNS)
    exact_duplicates = matches.filter(F.col("place") != F.col("first")).select(
        "place.*"
    )
    if max_edits == 0:
        return exact_duplicates
    candidates = number_rows(
        settle(_find_candidate_lines(docs, distinct_lines)), "rank", ["first"]
    )
    return exact_duplicates.unionByName(
        _find_near_duplicate_lines(candidates, max_edits).select("first.*")
    )


def _segment_hashes(max_edits: int) -> Column:
    """Return segment hashes such that lines within ``max_edits`` share one (Li et al., 2011).

    If the shorter line is split into ``max_edits + 1`` segments, at least one segment appears
    unchanged in the longer line, near the same position.
    """
    n_segments, hashes = max_edits + 1, []
    for length_diff in range(n_segments):
        shorter_length = F.col("chars") - length_diff
        for i in range(n_segments):
            start, end = (
                F.floor(shorter_length / n_segments * j).cast("int") for j in (i, i + 1)
            )
            n_after = max_edits - i
            for shift in range(
                max(-i, length_diff - n_after), min(i, length_diff + n_after) + 1
            ):
                segment = F.substring("line", start + shift + 1, end - start)
                hashes.append(F.xxhash64(shorter_length, F.lit(i), segment))
    return F.array_distinct(F.array(*hashes))


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return distinct lines that share a segment hash. Only these can be near duplicates."""
    segments = distinct_lines.select("first", F.explode("parts").alias("part"))
    shared_hashes = settle(
        segments.groupBy("part").count().filter(F.col("count") > 1).select("part")
    )
    candidates = lookup(segments, shared_hashes, "part", "left_semi").groupBy(
        "first.document"
    )
    candidates = settle(candidates.agg(F.collect_set("first.line_no").alias("numbers")))

    def extract_candidates(lines: Column) -> Column:
        def build_line_struct(line_no: Column) -> Column:
            position = F.struct("document", line_no.alias("line_no"))
            return F.struct(position.alias("first"), lines[line_no].alias("line"))

        return F.transform("numbers", build_line_struct)

    texts = docs.select(document_key().alias("document"), "text").join(
        candidates, "document"
    )
    return texts.select(
        F.inline(let(F.split("text", "\n"), extract_candidates))
    ).distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct ``lines`` within ``max_edits`` of a line with a lower ``rank``.

    Each variant joins only to the earliest line with the same key that ``max_edits`` allows.
    This limits join fan-out: no key produces more rows than it has variants.
    """
    variants = _hash_deletion_variants(
        across_tasks(lines.select("rank", "line"), "rank"), max_edits
    )
    min_ranks = (
        F.min(F.when(F.col("deleted") <= max_deletions, F.col("rank")))
        for max_deletions in range(max_edits + 1)
    )
    keys = variants.groupBy("key").agg(
        F.array(*min_ranks).alias("earliest"), F.max("rank").alias("latest")
    )
    shared_keys = settle(
        keys.filter(F.col("earliest")[max_edits] < F.col("latest")).drop("latest")
    )
    match_rank = F.col("earliest")[max_edits - F.col("edits")]
    candidate_pairs = variants.join(shared_keys, "key").select(
        "rank", match_rank.alias("partner")
    )
    candidate_pairs = settle(
        candidate_pairs.filter(F.col("partner") < F.col("rank")).distinct()
    )

    other_lines = lines.select(
        F.col("rank").alias("partner"), F.col("line").alias("other")
    )
    line_pairs = candidate_pairs.join(lines, "rank").join(other_lines, "partner")
    return line_pairs.filter(_within_edit_distance(F.array("line", "other"), max_edits))


def _within_edit_distance(pair: Column, max_edits: int) -> Column:
    """Check whether two lines are at most ``max_edits`` edits apart.

    Spark's ``levenshtein`` takes quadratic time, so strip the common prefix and suffix first.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        prefix_length = common_prefix_length(pair)
        return F.transform(
            pair, lambda line: F.reverse(F.substr(line, prefix_length + 1))
        )

    trimmed_pair = let(let(pair, strip_prefix_and_reverse), strip_prefix_and_reverse)
    return let(
        trimmed_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits) >= 0
    )


def _hash_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hash ``key`` for every way to remove up to ``max_edits`` characters from a line.

    A character is either deleted or replaced by a gap marker; ``edits`` counts both operations
    and ``deleted`` only deletions. Lines that share a variant differ by one substitution per gap
    plus the sum of their ``deleted`` counts. Only the final edit is hashed without building the
    full variant string.
    """
    variants = lines.withColumns({"edits": F.lit(0), "deleted": F.lit(0)})
    for _ in range(max_edits - 1):
        deleted = F.overlay("line", F.lit(""), "at", 1)
        masked = F.overlay("line", F.lit(_GAP_MARKER), "at", 1)
        options = _explode_deletion_options(
            F.col("line"), deleted, masked, F.col("at") == 1, "line"
        )
        edited = _explode_positions(variants, "line").select("rank", options)
        variants = edited.filter(F.isnotnull("line")).distinct()

    blocks = _explode_positions(_hash_variant_blocks(variants), "block")
    deleted = F.col("closed_rest").bitwiseXOR(
        _block_hash(F.overlay("longer", F.lit(""), "at", 1))
    )
    masked = F.col("rest").bitwiseXOR(
        _block_hash(F.overlay("block", F.lit(_GAP_MARKER), "at", 1))
    )
    is_first = (F.col("number") == 0) & (F.col("at") == 1)
    keys = blocks.select(
        "rank",
        _explode_deletion_options(F.col("whole"), deleted, masked, is_first, "key"),
    )
    return keys.filter(F.isnotnull("key"))


def _hash_variant_blocks(variants: DataFrame) -> DataFrame:
    """Split each variant into blocks and compute, per block, the combined hash of the others.

    A key is the XOR of its block hashes. A deletion shifts subsequent blocks by one character,
    so cumulative XORs give each key in constant time regardless of line length.
    """
    block_array = F.regexp_extract_all(
        "line", F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}|^$"), 0
    )
    variant_columns = ["rank", "edits", "deleted", "spelling"]
    blocks = variants.withColumn("spelling", F.xxhash64("line"))
    blocks = blocks.select(
        *variant_columns, F.posexplode(block_array).alias("number", "block")
    )
    window = Window.partitionBy(variant_columns)
    ordered_window = window.orderBy("number")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    next_character = F.substring(F.lead("block", default="").over(ordered_window), 1, 1)
    blocks = blocks.withColumn("longer", F.concat("block", next_character)).withColumns(
        {
            "own": _block_hash(F.col("block")),
            "shifted": _block_hash(F.substring("longer", 2, _BLOCK_CHARS)),
        }
    )
    prefix_hash = F.bit_xor("own").over(running_window).bitwiseXOR(F.col("own"))
    suffix_hash = (
        F.bit_xor("shifted")
        .over(window)
        .bitwiseXOR(F.bit_xor("shifted").over(running_window))
    )
    blocks = blocks.withColumns(
        {
            "whole": F.bit_xor("own").over(window),
            "closed_rest": prefix_hash.bitwiseXOR(suffix_hash),
        }
    )
    return blocks.withColumn("rest", F.col("whole").bitwiseXOR(F.col("own")))


def _block_hash(content: Column) -> Column:
    return F.when(content == "", F.lit(0)).otherwise(F.xxhash64("number", content))


def _explode_positions(df: DataFrame, text_column: str) -> DataFrame:
    last_position = F.greatest(F.length(text_column), F.lit(1))
    return df.withColumn("at", F.explode(F.sequence(F.lit(1), last_position)))


def _explode_deletion_options(
    original: Column, deleted: Column, masked: Column, emit_original: Column, name: str
) -> Column:
    """Emit three rows per position: deleted, masked and original (null unless ``emit_original``)."""

    def build_option(value: Column, n_edits: int, n_deletions: int) -> Column:
        return F.struct(
            value.alias(name),
            (F.col("edits") + n_edits).alias("edits"),
            (F.col("deleted") + n_deletions).alias("deleted"),
        )

    unchanged = build_option(F.when(emit_original, original), 0, 0)
    return F.inline(
        F.array(unchanged, build_option(deleted, 1, 1), build_option(masked, 1, 0))
    )
