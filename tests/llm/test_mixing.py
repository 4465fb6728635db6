import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, sort_nulls_first, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from trialhouse.llm.frames import with_running_total, deterministic_uniform
from trialhouse.llm.inputs import read_table
from trialhouse.llm.mixing import MixConfig, allocate_copies, mix_documents
from trialhouse.llm.queries import TRAINING_MIX, source_mix


def reference_targets(sizes: dict) -> dict:
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s, w in uncapped_weights.items()
            if w * size_per_weight > 3 * sizes[s]
        }
        if not capped_targets:
            return targets | {
                s: weight * size_per_weight for s, weight in uncapped_weights.items()
            }
        targets |= capped_targets
        uncapped_weights = {
            s: weight
            for s, weight in uncapped_weights.items()
            if s not in capped_targets
        }


def assert_meets_targets(allocation_df, rows):
    doc_sizes = [(row[0], len((row[1] or "").encode().split()), row[3]) for row in rows]
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for (_, size, source), count in Counter(doc_sizes).items():
        source_sizes[source] += size * count
        max_doc_sizes[source] = max(max_doc_sizes[source], size * count)
    targets = reference_targets(source_sizes)
    allocations = allocation_df.collect()
    assert sort_nulls_first(
        (row.doc_id, row.size, row.source) for row in allocations
    ) == sort_nulls_first(doc_sizes)
    for row in allocations:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6
        for s in source_sizes
    )


def test_running_total_spans_range_partitions_of_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (random.Random(k).choice([None, "a", "b", "b", "b"]), k, k % 7)
        for k in range(300)
    ]
    totals_df = with_running_total(
        make_df("g string, k int, v int", rows), col("v"), "sum", ["k"], ["g"]
    )
    expected = [
        (*row, sum(r[2] for r in rows[: row[1]] if r[0] == row[0])) for row in rows
    ]
    assert values(totals_df) == sort_nulls_first(expected)


def test_edge_case_documents_meet_targets_after_repeated_redistribution(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, None, None, "no words"),
        (10, "x " * 9000, None, "ｚ"),
    ]
    rows += [(20 + k, "x " * k * 10, None, "𝛼") for k in range(70)]
    docs = with_conflicting_columns(documents(rows))
    allocation_df = allocate_copies(docs, TRAINING_MIX).cache()
    assert_meets_targets(allocation_df, rows)

    mixed_rows = values(mix_documents(docs.repartition(5), TRAINING_MIX))
    expected_ids = [
        doc_id
        for doc_id, n in values(allocation_df, "doc_id", "copies")
        for _ in range(n)
    ]
    assert [row[0] for row in mixed_rows] == expected_ids
    assert set(mixed_rows) <= set(values(docs))


def test_sampling_selects_fixed_size_sample_with_lowest_pareto_ranks(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source"
    )
    docs = docs.union(
        make_df("doc_id bigint, text string, source string", [(-1, "", "unnamed")])
    )
    config = MixConfig({"s": 1}, share=1.25, importance="1 + doc_id % 4", seed=7)
    upsampled_ids = set(
        values(allocate_copies(docs, config).where("copies = 2"), "doc_id")
    )

    draws = values(
        spark.range(4000),
        "id",
        deterministic_uniform(lit(7), "id", lit(1).cast("bigint")),
    )
    probabilities = [(1 + k % 4) / 10 for k in range(4000)]
    ranks = sorted(
        (u / (1 - u) * (1 - probabilities[k]) / probabilities[k], k) for k, u in draws
    )
    assert upsampled_ids == {k for _, k in ranks[:1000]}
    rates = defaultdict(float)
    for k in upsampled_ids:
        rates[probabilities[k]] += 1 / 1000
    assert all(
        rate == pytest.approx(probability, abs=0.04)
        for probability, rate in rates.items()
    )


def test_documents_with_inclusion_probability_one_are_always_sampled(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'word' AS text", "string(NULL) AS source"
    )
    config = MixConfig(
        {None: 1}, share=0.2, importance="if(doc_id < 10, 1000, nullif(doc_id % 2, 0))"
    )
    sampled_ids = values(allocate_copies(docs, config).where("copies = 1"), "doc_id")
    assert (
        sampled_ids[:10] == list(range(10))
        and len(sampled_ids) == 20
        and all(k % 2 for k in sampled_ids[10:])
    )


def test_empty_input_returns_no_rows(spark):
    assert values(allocate_copies(documents([]), TRAINING_MIX)) == []


def test_sample_data_sources_meet_targets(spark, sample_dir):
    rows = values(read_table(spark, sample_dir, "documents"))
    assert_meets_targets(source_mix(spark, sample_dir), rows)
