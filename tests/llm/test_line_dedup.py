import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sort_nulls_first, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trialhouse.llm import line_dedup
from trialhouse.llm.inputs import read_table
from trialhouse.llm.patience import find_common_blocks, patience_matches
from trialhouse.llm.queries import documents_without_repeated_lines

LINES_STRATEGY = st.lists(st.integers(0, 9), max_size=25)


def text(*lines: int | str) -> str:
    """Join lines into a text, using each integer as the seed for a long generated line."""
    return "\n".join(
        generate_text(line, 12) if isinstance(line, int) else line for line in lines
    )


def test_alignment_prioritizes_unique_lines_over_repeated_lines():
    old, new = "xA}}}BCy", "z}}}ABCw"
    assert "".join(new[j] for j in sorted(patience_matches(old, new))) == "ABC"
    assert patience_matches("xA}}B}", "yA}}B}") == {k: k for k in range(1, 6)}


@settings(deadline=None, database=None, max_examples=300)
@given(LINES_STRATEGY, LINES_STRATEGY)
def test_alignment_preserves_order_and_blocks_cover_shared_lines(old, new):
    matches = sorted(patience_matches(old, new).items())
    assert all(new[j] == old[i] for j, i in matches)
    assert [i for _, i in matches] == sorted({i for _, i in matches})
    blocks = list(find_common_blocks(old, new))
    assert all(bytes(new[block.start : block.stop]) in bytes(old) for block in blocks)
    assert set().union(*blocks) == {j for j, line in enumerate(new) if line in old}


def test_removes_duplicate_blocks_from_later_document_only(spark):
    cases = [
        (text(1, "Yes.", 2, 3, 1), text(1, "Yes.", 2, 3, 1)),
        (text(4, 1, "", "Yes.", f"  {generate_text(2, 12)}\r", 5, ""), text(4, 5, "")),
        (text(3, 6, 1, 1, 7, "Yes."), text(6, 7, "Yes.")),
        (text("Home", 8, "About us"), text("Home", 8, "About us")),
        (
            text("Home", "About us", "Contact form"),
            text("Home", "About us", "Contact form"),
        ),
        (text(9, "Home", "About us", "Contact form", 5), text(9)),
        (text(1, "Yes.", 2, 3, 1), ""),
    ]
    docs = documents([(k, before) for k, (before, _) in enumerate(cases)][::-1])
    rows = values(line_dedup.dedup_lines(docs), "doc_id", "text", "n_removed")
    assert [row[1] for row in rows] == [after for _, after in cases]
    assert [row[2] for row in rows] == [0, 4, 3, 0, 0, 4, 5]


def test_removes_passage_shared_by_all_documents_with_linear_pair_count(
    spark, monkeypatch
):
    find_pairs = line_dedup.overlapping_pairs
    pairs = []

    def record_pairs(*args):
        pairs.extend((pairs_df := find_pairs(*args)).collect())
        return pairs_df

    monkeypatch.setattr(line_dedup, "overlapping_pairs", record_pairs)
    docs = documents([(k, text(1000 + k, 1, 2)) for k in range(500)])
    expected = [(0, text(1000, 1, 2))] + [(k, text(1000 + k)) for k in range(1, 500)]
    assert values(line_dedup.dedup_lines(docs), "doc_id", "text") == expected
    assert len(pairs) == 499


def test_removes_short_line_above_document_frequency_threshold(spark):
    threshold = line_dedup.RARE_HOLDERS
    footer_rows = [(k, text(k, " Back to top")) for k in range(threshold + 1)]
    rare_line_rows = [
        (100 + k, text("Yes.", 100 + k, "Yes.")) for k in range(threshold)
    ] * 2
    intra_doc_repeat_rows = [
        (200, text(*["Again."] * 3000)),
        (201, text(201, "Again.")),
    ]
    expected = [
        footer_rows[0],
        *[(k, text(k)) for k in range(1, threshold + 1)],
        *rare_line_rows,
        *intra_doc_repeat_rows,
    ]
    deduped_df = line_dedup.dedup_lines(
        documents(footer_rows + rare_line_rows + intra_doc_repeat_rows)
    )
    assert values(deduped_df, "doc_id", "text") == sort_nulls_first(expected)


@pytest.mark.parametrize("n_before", [0, 255])
def test_removes_short_trailing_line_with_preceding_frequent_line(spark, n_before):
    unique_lines = range(2000, 2000 + n_before)
    rows = [(0, text("Thing.", 1)), *[(k, text(1, 1000 + k)) for k in range(1, 12)]]
    rows += [(20, text(1, "Thing.", 2)), (21, text(*unique_lines, 1, "Thing.", 3))]
    deduped_texts = dict(
        values(line_dedup.dedup_lines(documents(rows)), "doc_id", "text")
    )
    assert (deduped_texts[20], deduped_texts[21]) == (
        text("Thing.", 2),
        text(*unique_lines, 3),
    )


def test_rows_with_duplicate_ids_are_aligned_once_each(spark, monkeypatch):
    map_batches = line_dedup.map_batches
    alignment_counts = []

    def count_alignments(pairs_df, *args):
        alignment_counts.append(pairs_df.count())
        return map_batches(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "map_batches", count_alignments)
    duplicate_rows = [(1, text(1, 2))] * 200
    docs = documents(duplicate_rows + [(2, text(1000 + k, 1, 2)) for k in range(300)])
    expected = duplicate_rows + [(2, text(1000 + k)) for k in range(300)]
    assert values(line_dedup.dedup_lines(docs), "doc_id", "text") == sort_nulls_first(
        expected
    )
    assert alignment_counts == [300]


def test_edge_case_documents_are_unchanged_except_duplicates(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(1, 40)),
        (9, EDGE_CASE_DOCUMENTS[6][1] + "\nThe end."),
    ]
    docs = with_conflicting_columns(documents(rows))
    expected_changes = {8: ("", 1), 9: ("The end.", 250)}
    expected = [
        (row[0], *expected_changes.get(row[0], (row[1], 0)), "extra") for row in rows
    ]
    deduped_df = line_dedup.dedup_lines(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "n_removed", "key") == sort_nulls_first(
        expected
    )


def test_fully_aligns_documents_with_many_short_lines(spark):
    lines = [str(n % 30_000) for n in range(100_000)]
    docs = documents(
        [(1, text(*lines)), (2, text("new", *lines[50_000:], *lines[:50_000]))]
    )
    assert values(line_dedup.dedup_lines(docs).where("doc_id = 2"), "text") == ["new"]


@pytest.mark.parametrize("same_greetings", [False, True])
def test_aligns_concatenated_document_with_each_source_document(spark, same_greetings):
    names = ["" if same_greetings else f" {k}" for k in range(600)]
    sources = [
        text(f"Hi{name}.", 2 * k, 2 * k + 1, f"Bye{name}.")
        for k, name in enumerate(names)
    ]
    expected_texts = [
        text(2 * k, 2 * k + 1) if k and same_greetings else sources[k]
        for k in range(600)
    ]
    docs = documents([*enumerate(sources[:300]), (300, text(*sources))])
    docs = docs.union(
        documents([(301 + k, source) for k, source in enumerate(sources[300:])])
    )
    deduped_texts = [
        row[1] for row in values(line_dedup.dedup_lines(docs), "doc_id", "text")
    ]
    assert deduped_texts == [
        *expected_texts[:300],
        text(*expected_texts[300:]),
        *[""] * 300,
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(line_dedup.dedup_lines(documents([]))) == []


def test_sample_data_keeps_long_lines_only_in_first_document(spark, sample_dir):
    before = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    after = dict(
        values(documents_without_repeated_lines(spark, sample_dir), "doc_id", "text")
    )
    seen = set()
    for doc_id, original in before:
        lines, deduped_lines = (
            [line.strip() for line in t.split("\n")] for t in (original, after[doc_id])
        )
        allowed_duplicates = {
            line for line in lines if line in seen and len(line) < 20
        } | {""}
        new_lines = [line for line in lines if line and line not in seen]
        assert [
            line for line in deduped_lines if line not in allowed_duplicates
        ] == new_lines
        seen.update(lines)
