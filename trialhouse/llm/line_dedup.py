"""Line deduplication by pairwise alignment: remove lines that appear in an earlier document.

1. Reduce each document to an *outline*: the hashes of its non-blank lines. Long outlines are split
   into overlapping *sections*, which bounds the cost per pair however many matches a document has.
2. Generate candidate pairs from documents that share a hash.
3. Align the outlines of each pair with patience diff.
4. Remove the common blocks from the document with the larger ``doc_id``. Also remove
   *boilerplate*: lines too short to form a block that occur in too many documents to be chance.

Only the first and last steps read the document text.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    explode_outer,
    get,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trialhouse.llm.frames import annotate, document_key
from trialhouse.llm.patience import find_common_blocks
from trialhouse.llm.tasks import Batches, map_batches
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

MIN_BLOCK_CHARS = 20
RARE_HOLDERS = 8

_SECTION_LINES = 256
_PADDING = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = RARE_HOLDERS,
) -> DataFrame:
    """Remove duplicate blocks from each row's ``text`` and add the line count ``n_removed``.

    A duplicate block is a run of lines that also appears in an earlier document, ignoring blank
    lines and leading or trailing whitespace. Blocks shorter than ``min_block_chars`` characters are
    treated as coincidental and kept, but a line of any length that occurs under more than
    ``rare_holders`` ids is kept only under the smallest id. Duplicates within a single document are
    kept. The remaining lines are not modified.

    Long texts are not truncated. Null and blank texts are unchanged, and an exact duplicate becomes
    blank. Rows with the same id, including duplicate rows, are not deduplicated against each other,
    and rows with a null id pass through unchanged. An existing ``n_removed`` column is overwritten;
    all other columns are preserved. Empty input returns an empty DataFrame.
    """
    outlines = materialize(_build_line_sections(docs, min_block_chars), "outlines")
    pairs = overlapping_pairs(outlines, min_block_chars, rare_holders)
    later = outlines.selectExpr("section AS later", "key", "lines")
    earlier = outlines.selectExpr("section AS earlier", "lines.hash AS old")
    # Join the earlier side last so a heavily duplicated document is not shuffled once per pair.
    joined = join_lookup(join_lookup(pairs, later, "later"), earlier, "earlier")
    align = partial(_align_section_pairs, min_block_chars)
    schema = (
        f"key {outlines.schema['key'].dataType.simpleString()}, first int, last int"
    )
    blocks = map_batches(joined.select("key", "lines", "old"), align, schema)
    lines = blocks.select("key", explode(sequence("first", "last")).alias("line"))
    lines = lines.union(
        _find_boilerplate_lines(outlines, min_block_chars, rare_holders)
    )
    removals = lines.groupBy("key").agg(collect_set("line").alias("lines"))
    return annotate(
        docs, document_key(), materialize(removals, "removals"), _remove_lines
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Apply :func:`dedup_lines` without adding ``n_removed``, and drop documents it empties."""
    deduped = dedup_lines(
        docs.select("doc_id", "text", _row_without_text(docs).alias("row"))
    )
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    full_row = col("row").withField("text", col("text"))
    return deduped.where(should_keep).select(full_row.alias("row")).select("row.*")


def overlapping_pairs(
    outlines: DataFrame, min_block_chars: int, rare_holders: int
) -> DataFrame:
    """Return candidate pairs of sections to align, from an ``earlier`` and a ``later`` document.

    For a rare hash, found in at most ``rare_holders`` sections, each section is paired with all
    earlier ones. For a frequent hash, each section is paired only with the first, which finds the
    same line at linear rather than quadratic cost.
    """
    block_key = explode_outer(array_distinct(_blocking_keys(min_block_chars))).alias(
        "probe"
    )
    keyed = outlines.select(col("section").alias("later"), block_key).where(
        "probe IS NOT NULL"
    )
    shared_keys = materialize(
        keyed.groupBy("probe").count().where("count > 1"), "shared-lines"
    )
    postings = materialize(join_lookup(keyed, shared_keys, "probe"), "line-holders")
    is_rare = col("count") <= rare_holders
    first_seen = (
        postings.where(~is_rare).groupBy("probe").agg(F.min("later").alias("earlier"))
    )
    candidates = first_seen.union(postings.where(is_rare).select("probe", "later"))
    pairs = join_lookup(postings, candidates, "probe").select("earlier", "later")
    return pairs.where(col("earlier.doc_id") < col("later.doc_id")).distinct()


def _find_boilerplate_lines(
    outlines: DataFrame, min_chars: int, rare_holders: int
) -> DataFrame:
    """Return ``key`` and ``line`` for duplicates of frequent short lines; needs no alignment."""
    short_line = inline(F.filter("lines", lambda line: line["chars"] < min_chars))
    lines = materialize(outlines.select("key", short_line), "short-lines")
    doc_counts = lines.groupBy("hash").agg(
        count_distinct("key.doc_id").alias("count"),
        F.min("key.doc_id").alias("first_id"),
    )
    frequent = materialize(doc_counts.where(col("count") > rare_holders), "boilerplate")
    duplicates = join_lookup(lines, frequent, "hash").where(
        col("key.doc_id") > col("first_id")
    )
    return duplicates.select("key", col("number").alias("line"))


def _row_without_text(docs: DataFrame) -> Column:
    """Return the row as a struct with an empty ``text``, to avoid carrying the text twice."""
    return struct(docs["*"]).withField("text", lit(""))


def _build_line_sections(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each document's non-blank lines and split them into overlapping sections.

    Each section overlaps the next by enough lines to complete any block that starts in it. Sections
    are numbered in input order, so a pair identifies exactly two rows even when ids are duplicated.
    The numbers are stable only after the result is materialized.
    """

    def to_line_struct(line: Column, idx: Column) -> Column:
        return struct(
            idx.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )

    def slice_section(start: Column) -> Column:
        stop = least(start + _SECTION_LINES + 2 * min_chars, array_size("lines"))
        return array_compact(
            transform(sequence(start, stop), lambda i: get("lines", i))
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_PADDING)))
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)
    starts = sequence(lit(0), array_size("lines"), lit(_SECTION_LINES))
    section_id = struct("key.doc_id", monotonically_increasing_id().alias("number"))
    return (
        docs.dropna(subset=["doc_id", "text"])
        .select(document_key().alias("key"), lines.alias("lines"))
        .select("key", explode(transform(starts, slice_section)).alias("lines"))
        .select(section_id.alias("section"), "key", "lines")
    )


def _blocking_keys(min_chars: int) -> Column:
    """Return the line hashes to use as blocking keys.

    A line shorter than ``min_chars`` is hashed together with its neighbours until the combined
    length reaches ``min_chars``. This is done in both directions, since the line may start or end a
    block.
    """

    def extend_span(step: int, span: Column, position: Column) -> Column:
        line = get("lines", position)
        extended = span.withField(
            "hash", xxhash64(span["hash"], line["hash"], lit(step))
        )
        extended = extended.withField("chars", span["chars"] + line["chars"])
        return when(span["chars"] < min_chars, extended).otherwise(span)

    def finalize_key(span: Column) -> Column:
        return when(span["chars"] >= min_chars, span["hash"])

    def span_key(line: Column, idx: Column, step: int) -> Column:
        # Iterate over positions because slicing makes Spark copy the whole array each time.
        neighbours = sequence(idx + step, idx + step * min_chars)
        return aggregate(neighbours, line, partial(extend_span, step), finalize_key)

    def forward_key(line: Column, idx: Column) -> Column:
        return when(
            idx < _SECTION_LINES, coalesce(finalize_key(line), span_key(line, idx, 1))
        )

    def backward_key(line: Column, idx: Column) -> Column:
        # Also cover the first lines of the next section, which cannot look back past its start.
        needs_key = (line["chars"] < min_chars) & (idx < _SECTION_LINES + min_chars)
        return when(needs_key, span_key(line, idx, -1))

    return concat(transform("lines", forward_key), transform("lines", backward_key))


def _align_section_pairs(min_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        lines, old_lines = batch["lines"], batch["old"]
        line_nums, hashes, chars = (
            field.to_numpy() for field in lines.values.flatten()
        )
        offsets = lines.offsets.to_pylist()
        old_offsets = old_lines.offsets.to_pylist()
        old_hashes = old_lines.values.to_numpy()
        row_indices, starts, ends = [], [], []
        for i, offset in enumerate(offsets[:-1]):
            old_section = old_hashes[old_offsets[i] : old_offsets[i + 1]].tolist()
            for block in find_common_blocks(
                old_section, hashes[offset : offsets[i + 1]].tolist()
            ):
                if chars[offset + block.start : offset + block.stop].sum() >= min_chars:
                    row_indices.append(i)
                    starts.append(offset + block[0])
                    ends.append(offset + block[-1])
        keys = batch["key"].take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            {"key": keys, "first": line_nums[starts], "last": line_nums[ends]}
        )


def _remove_lines(removal: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removal["lines"]
        )
        return array_join(transform(indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once instead of once per line.
    deduped_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return {
        "text": when(removal.isNull(), col("text")).otherwise(deduped_text),
        "n_removed": coalesce(array_size(removal["lines"]), lit(0)),
    }
