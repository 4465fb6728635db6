"""SimHash fingerprints and Hamming search, using only built-in Spark functions.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    explode_outer,
    expr,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    split,
    when,
    xxhash64,
)

from trialhouse.llm.linking import (
    block_masks,
    build_lsh_tables,
    choose_num_key_blocks,
    split_into_tiles,
)
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

DEFAULT_RADIUS = 3
MAX_TERM_WEIGHT = 32
DEFAULT_ROWS_PER_SPLIT = 4096

# One 64-bit sum accumulates the weights for two bits, one in each 32-bit lane.
_DUAL_LANE_MULTIPLIER = (1 << 32) | 1
_LOW_32_MASK = (1 << 32) - 1


def fingerprint_texts(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of the full ``text`` for each key.

    Terms are lower-cased word bigrams, plus the last word on its own. Each occurrence of a term
    votes for the bits set in its hash and against the others. Votes are weighted by the term's byte
    length, capped at ``MAX_TERM_WEIGHT``, because long terms are rarer and more informative.
    Fingerprints depend only on the text, so they are comparable across runs and corpora.

    Tied bits are 0, so null and blank texts give zero. Rows with the same key, including a null
    key, are aggregated together, so repeating a document's row does not change its fingerprint. The
    counters support up to a gigabyte of text per key. Other columns are ignored, and empty input
    produces empty output.
    """
    words = col("words")
    word = col("term.word")
    next_word = col("term.follower")
    tokens = array_remove(split(lower("text"), r"\s+"), "")
    next_words = F.slice(words, 2, array_size(words))
    bigram = explode_outer(
        arrays_zip(words.alias("word"), next_words.alias("follower"))
    )
    n_bytes = sum(coalesce(octet_length(token), lit(0)) for token in (word, next_word))
    terms_df = (
        docs_df.select(*keys, tokens.alias("words"))
        .select(*keys, bigram.alias("term"))
        .select(
            *keys,
            xxhash64(word, next_word).alias("term_hash"),
            least(n_bytes, lit(MAX_TERM_WEIGHT)).alias("weight"),
        )
    )
    bit_exprs = []
    for bit in range(32):
        packed_sum = (
            f"sum((shiftright(term_hash, {bit}) & {_DUAL_LANE_MULTIPLIER}) * weight)"
        )
        bit_exprs.append(
            f"if(2 * ({packed_sum} & {_LOW_32_MASK}) > sum(weight), 1L << {bit}, 0)"
        )
        bit_exprs.append(
            f"if(2 * shiftright({packed_sum}, 32) > sum(weight), 1L << {bit + 32}, 0)"
        )
    return terms_df.groupBy(*keys).agg(expr(" | ".join(bit_exprs)).alias("fingerprint"))


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / 64


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    radius: int = DEFAULT_RADIUS,
    key_blocks: int = 2,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Return each pair ``a < b`` within ``radius`` once. Input fingerprints must be distinct.

    Each LSH table is keyed on a different combination of ``key_blocks`` blocks, and only
    fingerprints with the same key are compared. More key blocks mean more tables with smaller
    buckets.
    """
    masks = block_masks(radius, key_blocks)
    tiles_df = split_into_tiles(
        build_lsh_tables(fingerprints_df, masks), "fingerprint", rows_per_split
    )
    left_df, right_df = (
        tiles_df.withColumnsRenamed({"fingerprint": alias, "side": f"{alias}_side"})
        for alias in "ab"
    )
    a, b = col("a"), col("b")
    first_shared_table = coalesce(
        *(
            when(a.bitwiseXOR(b).bitwiseAND(mask) == 0, k)
            for k, mask in enumerate(masks)
        )
    )
    is_near = (a < b) & (hamming_distance(a, b) <= radius)
    is_first_occurrence = (col("table") == first_shared_table) & (
        expr("a_side + b_side") == 0
    )
    # Force a sort-merge join: Spark's size estimate ignores the per-table row replication, so it
    # would broadcast far too much data.
    candidates_df = left_df.join(right_df.hint("merge"), ["table", "tile"])
    return candidates_df.where(is_near & is_first_occurrence).select(a, b)


def with_near_duplicate_counts(
    df: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within ``radius``.

    Identical fingerprints are counted before pairing, so a large duplicate group costs one row.
    """
    df = df.drop("n_near")
    distinct_df = materialize(
        df.groupBy("fingerprint").count(), "distinct-fingerprints"
    )
    pairs_df = find_near_duplicate_pairs(
        distinct_df, radius, choose_num_key_blocks(distinct_df.count(), radius)
    )
    edges_df = pairs_df.selectExpr("stack(2, a, b, b, a) AS (own, fingerprint)")
    neighbors_df = join_lookup(edges_df, distinct_df, "fingerprint").selectExpr(
        "own AS fingerprint", "count"
    )
    counts_df = (
        distinct_df.union(neighbors_df)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )
    return join_lookup(df, counts_df, "fingerprint")
