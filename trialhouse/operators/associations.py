"""Co-occurrence analysis of the countries and conditions listed by trials.

Trials with identical lists are aggregated before the lists are exploded. Pairs are generated only
within each distinct list and aggregated immediately. This avoids a self-join on trials, no matter
how many of them share a country or condition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from trialhouse.functions.lists import distinct_conditions, distinct_countries
from trialhouse.operators.balance import broadcast_if_small, join_lookup
from trialhouse.operators.graphs import connected_components, weighted_pagerank
from trialhouse.scratch import materialize

TOP_CONDITIONS_LIMIT = 10


def top_conditions_by_country(
    trials: DataFrame, k: int = TOP_CONDITIONS_LIMIT
) -> DataFrame:
    """Return each country's top ``k`` conditions by trial count, with their ``share`` of its trials."""
    country_trials = trials.select(
        distinct_conditions().alias("conditions"), "location_country"
    ).withColumn("country", explode(distinct_countries()))
    counts = (
        country_trials.select("country", explode_outer("conditions").alias("condition"))
        .dropna()
        .groupBy("country", "condition")
        .agg(count("*").alias("n_trials"))
    )
    window = Window.partitionBy("country").orderBy(desc("n_trials"), "condition")
    top_k = counts.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
    totals = country_trials.groupBy("country").agg(count("*").alias("total"))
    share = (col("n_trials") / col("total")).alias("share")
    return top_k.join(totals, "country").select(
        "country", "rank", "condition", "n_trials", share
    )


def country_pairs(trials: DataFrame) -> DataFrame:
    """Return pairs of countries that share trials, with their Jaccard index as ``overlap``."""
    lists = _country_lists(trials)
    totals = _count_trials_per_name(lists)
    pairs = _count_cooccurrences(lists)
    for side in ("a", "b"):
        pairs = join_lookup(pairs, totals.toDF(side, f"n_{side}"), side)
    return pairs.selectExpr(
        "a AS country_a",
        "b AS country_b",
        "shared AS shared_trials",
        "shared / (n_a + n_b - shared) AS overlap",
    )


def country_centrality(trials: DataFrame) -> DataFrame:
    """Compute each country's PageRank, weighting edges by the number of shared trials."""
    edges = _count_cooccurrences(_country_lists(trials)).withColumnRenamed(
        "shared", "weight"
    )
    return weighted_pagerank(edges).withColumnRenamed("node", "country")


def cluster_conditions(
    trials: DataFrame, min_shared: int = 2, inv_min_jaccard: int = 10
) -> DataFrame:
    """Assign each condition to its connected component, named after the component's first member.

    Two conditions share an edge if at least ``min_shared`` trials list both and their Jaccard
    index is at least ``1 / inv_min_jaccard``.
    """
    lists = _lists(trials, "condition", distinct_conditions())
    totals = materialize(_count_trials_per_name(lists), "conditions")
    roots = connected_components(
        _build_condition_edges(lists, totals, min_shared, inv_min_jaccard)
    )
    members = totals.join(
        roots.withColumnRenamed("node", "name"), "name", "left"
    ).selectExpr("name AS condition", "n_trials", "coalesce(root, name) AS group_name")
    non_root_counts = roots.groupBy(col("root").alias("group_name")).count()
    return join_lookup(members, non_root_counts, "group_name", "left").select(
        *members.columns, (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def _build_condition_edges(
    lists: DataFrame, totals: DataFrame, min_shared: int, inv_min_jaccard: int
) -> DataFrame:
    """Return the condition pairs that meet both thresholds, pruning by frequency before pairing.

    Pruning skips conditions with fewer than ``min_shared`` trials (most of the long tail) and pairs
    in which one condition is more than ``inv_min_jaccard`` times as frequent as the other.
    """
    exploded = lists.select("list_id", "trials", explode_outer("names").alias("name"))
    frequent = broadcast_if_small(totals.where(col("n_trials") >= min_shared))
    sorted_by_frequency = (
        join_lookup(exploded, frequent, "name")
        .groupBy("list_id", "trials")
        .agg(sort_array(collect_list(struct("n_trials", "name"))).alias("names"))
    )
    n_a = col("a.n_trials")
    n_b = col("b.n_trials")
    shared = col("shared")
    candidates = F.filter(
        _subsequent_names(), lambda other: other["n_trials"] <= inv_min_jaccard * n_a
    )
    is_edge = (shared >= min_shared) & (inv_min_jaccard * shared >= n_a + n_b - shared)
    pairs = _count_cooccurrences(sorted_by_frequency, candidates)
    return pairs.where(is_edge).selectExpr("a.name AS a", "b.name AS b")


def _lists(trials: DataFrame, column: str, names: Column) -> DataFrame:
    """Return each distinct list in ``column`` with its parsed ``names`` and ``trials`` count."""
    counts = trials.where(col(column).isNotNull()).groupBy(column).count()
    list_id = unhex(sha2(column, 256)).alias("list_id")
    return counts.select(list_id, names.alias("names"), col("count").alias("trials"))


def _country_lists(trials: DataFrame) -> DataFrame:
    return _lists(trials, "location_country", sort_array(distinct_countries()))


def _count_trials_per_name(lists: DataFrame) -> DataFrame:
    exploded = lists.select(explode_outer("names").alias("name"), "trials").dropna()
    return exploded.groupBy("name").agg(F.sum("trials").alias("n_trials"))


def _count_cooccurrences(
    lists: DataFrame, candidates: Column | None = None
) -> DataFrame:
    """Count the trials ``shared`` by each name ``a`` and each candidate ``b`` later in its list."""
    candidates = _subsequent_names() if candidates is None else candidates
    return (
        lists.select("names", "trials", posexplode_outer("names").alias("at", "a"))
        .select("a", explode(candidates).alias("b"), "trials")
        .groupBy("a", "b")
        .agg(F.sum("trials").alias("shared"))
    )


def _subsequent_names() -> Column:
    return F.slice("names", col("at") + 2, size("names"))
