"""Mix sources to target weights using full copies and Pareto order sampling.

If a source's target is 2.4 times its size, every document is included twice. The remaining 0.4 is
sampled without replacement: documents are ranked by random odds divided by their inclusion odds,
and the lowest ranks are selected. The sample size is fixed in advance, in words, so a source misses
its target by at most half a document. See Rosén, "On sampling with probability proportional to
size" (1997).

The plan has one row per source. Applying it to a document requires only that source's row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from trialhouse.llm.frames import with_running_total, deterministic_uniform
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights``
        A mapping from source to weight; unlisted sources get weight 0. Alternatively, a list that
        is cycled over the sources in code point order, nulls last.
    ``share``
        The word count of the mix, as a multiple of the word count of the corpus.
    ``max_copies``
        The maximum number of copies per document. A source's shortfall is redistributed to the
        other sources.
    ``importance``
        A SQL expression over a document's columns and its ``size`` in words. The inclusion
        probability is proportional to it. The default slightly favours documents over fragments.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    importance: str = "log1p(size)"
    seed: int = 0


def allocate_copies(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, the row's ``size``, its source's ``source_size`` and ``target``,
    the number of ``copies``, and the words they contribute as ``taken``.

    A null source is treated as a regular source. A null or blank text has size 0 and gets only full
    copies; a source with no words has target 0 and gets no copies. Documents are never truncated.
    Every row is counted, and rows with the same id (including null) and size get the same random
    draw, so duplicate rows are sampled or skipped together. Other columns are ignored, and empty
    input returns an empty DataFrame. The result depends on the rows and the seed, not on row order
    or partitioning.
    """
    doc_sizes = materialize(_compute_document_sizes(docs, mix).drop("row"), "sizes")
    allocated = _with_copies(doc_sizes, plan_mix(doc_sizes, mix), mix)
    words = (col("copies") * col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", words, "source", "copies"
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Repeat each input row by the number of copies that :func:`allocate_copies` assigns to it."""
    doc_sizes = _compute_document_sizes(docs, mix)
    plan = plan_mix(materialize(doc_sizes.drop("row"), "sizes"), mix)
    explode_copies = explode(array_repeat(lit(0), col("copies")))
    return (
        _with_copies(doc_sizes, plan, mix).select("row", explode_copies).select("row.*")
    )


def plan_mix(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each source's ``target``, ``whole`` copy count and sampling cutoff ``last_rank``."""
    size = col("size")
    source_size = col("source_size")
    sources = doc_sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"), F.sum(size * col("importance")).alias("mass")
    )
    full_copies = coalesce(floor(try_divide("target", source_size)), lit(0))
    remainder = col("target") - full_copies * source_size
    # Scale the inclusion probabilities so the expected sampled word count equals the remainder.
    quotas = _with_targets(_with_weights(sources, mix), mix).withColumns(
        {
            "whole": full_copies,
            "remainder": remainder,
            "scale": try_divide(remainder, "mass"),
        }
    )
    quotas = materialize(quotas, "quotas")

    ranked = join_lookup(doc_sizes, quotas, "source").withColumn(
        "rank", _pareto_rank(mix)
    )
    ranks = ranked.dropna(subset="rank").groupBy("source", "rank", "remainder")
    ranks = ranks.agg(F.sum(size).alias("size"))
    ranks = with_running_total(ranks, size, "before", order=["rank"], by=["source"])
    reduces_error = col("before") + size / 2 < col("remainder")
    cutoffs = (
        ranks.where(reduces_error)
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return materialize(join_lookup(quotas, cutoffs, "source", "left"), "mix-plan")


def _compute_document_sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    importance = greatest(expr(mix.importance).cast("double"), lit(0.0))
    doc_sizes = docs.withColumns({"row": struct("*"), "size": size})
    return doc_sizes.select(
        "doc_id", "source", "size", importance.alias("importance"), "row"
    )


def _with_weights(sources: DataFrame, mix: MixConfig) -> DataFrame:
    source = col("source")
    if isinstance(mix.weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in mix.weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    indexed = with_running_total(sources, lit(1), "weight", [source.asc_nulls_last()])
    weights = lit([float(weight) for weight in mix.weights])
    return indexed.withColumn("weight", weights[col("weight") % len(mix.weights)])


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Allocate words by weight, redistributing any excess over a source's cap (water-filling)."""
    sources = materialize(sources, "sources")
    weight = col("weight")
    cap = col("source_size") * mix.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        budget = mix.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_rate = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = new_rate


def _pareto_rank(mix: MixConfig) -> Column:
    """Return random odds / inclusion odds: negative if inclusion is certain, null if impossible."""
    draw = deterministic_uniform(lit(mix.seed), "doc_id", "size")
    inclusion_prob = col("scale") * col("importance")
    odds_ratio = draw / (1 - draw) / (inclusion_prob / (1 - inclusion_prob))
    return when(inclusion_prob >= 1, -draw).when(inclusion_prob > 0, odds_ratio)


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, mix: MixConfig) -> DataFrame:
    sampled = when(_pareto_rank(mix) <= col("last_rank"), 1).otherwise(0)
    copies = (col("whole") + sampled).cast("int")
    return join_lookup(doc_sizes, plan, "source").withColumn("copies", copies)
