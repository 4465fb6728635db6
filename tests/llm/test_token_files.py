import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import sort_nulls_first, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from trialhouse.llm import range_coder, token_files, tokens
from trialhouse.llm.inputs import read_table
from trialhouse.llm.queries import token_file_contents
from trialhouse.llm.tokens import Vocabulary

BLOCK_SIZE = range_coder.IDS_PER_BLOCK
RNG = np.random.default_rng(1)
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [*" \n\t\r\x0b\x1c\x85 ́.,!'|<Σİß7éA", "'s", "<|endoftext|>", "Word"]
    )
    | st.text(max_size=3)
).map("".join)


def bits_per_id(ids: np.ndarray) -> float:
    return 32 * len(range_coder.encode(ids.astype("<u4")).words) / len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=9)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=3))
    def check(texts):
        batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        ((_, lengths, ids),) = vocabulary.encode([batch])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    check()


def test_uncached_words_are_encoded_in_batches(monkeypatch, vocabulary, plain_ids):
    encoder = tokens._CachingEncoder(vocabulary.definition)
    inputs = []
    encode = encoder._encode_each
    monkeypatch.setattr(
        encoder, "_encode_each", lambda texts: inputs.extend(texts) or encode(texts)
    )
    text = " ".join(map("".join, product("abéqxz", repeat=5)))
    assert encoder.encode(pa.array([text]))[0].tobytes() == plain_ids(text)[:-4]
    assert len(inputs) < 100


def test_token_ids_are_correct_after_cache_eviction(monkeypatch, vocabulary, plain_ids):
    for name, limit in {
        "_CACHED_WORDS": 300,
        "_KEPT_WORDS": 200,
        "_CACHE_CHUNKS": 3,
    }.items():
        monkeypatch.setattr(tokens, name, limit)
    encoder = tokens._CachingEncoder(vocabulary.definition)
    rng = np.random.default_rng(2)
    words = [*map("".join, product("aBé7'", repeat=4)), "long" * 10]
    for _ in range(30):
        text = " ".join(rng.choice(words, 80))
        assert encoder.encode(pa.array([text]))[0].tobytes() == plain_ids(text)[:-4]
        assert len(encoder._cache) <= 300


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [0] * (BLOCK_SIZE + 1),
        [range_coder.MAX_ALPHABET_SIZE - 1, 0] * (BLOCK_SIZE // 2),
        RNG.integers(0, range_coder.MAX_ALPHABET_SIZE, 40 * BLOCK_SIZE),
        RNG.zipf(1.2, 30 * BLOCK_SIZE - 5) % 50_000,
        np.where(
            RNG.random(50 * BLOCK_SIZE) < 0.999,
            5,
            RNG.integers(0, 999, 50 * BLOCK_SIZE),
        ),
    ],
    ids=["one", "constant", "alternating", "uniform", "skewed", "rare surprises"],
)
def test_range_coder_round_trip(ids):
    ids = np.asarray(ids, "<u4")
    np.testing.assert_array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_improves_compression():
    noise = RNG.integers(0, 64, 16 * BLOCK_SIZE)
    block_local_ids = noise % 4 + np.arange(len(noise)) // BLOCK_SIZE * 4
    first_order_ids = np.arange(len(noise)) % 64
    second_order_ids = np.resize(RNG.integers(0, 16, 100), len(noise))
    assert 6 < bits_per_id(noise) < 6.2
    assert bits_per_id(block_local_ids) < 3.5
    assert bits_per_id(first_order_ids) < 0.5
    assert bits_per_id(second_order_ids) < 2.2


def test_blocks_decode_independently_and_corruption_is_detected():
    ids = (RNG.zipf(1.3, 3 * BLOCK_SIZE) % 1000).astype("<u4")
    encoded = range_coder.encode(ids)
    # Flip a bit to corrupt the first block.
    encoded.words[9] ^= 1
    np.testing.assert_array_equal(
        range_coder.decode(encoded, slice(1, 2)), ids[BLOCK_SIZE : 2 * BLOCK_SIZE]
    )
    with pytest.raises(range_coder.CorruptBlockError, match="block 0"):
        range_coder.decode(encoded)


def test_rejects_corrupt_header_or_truncated_file():
    content = token_files.encode_file(
        pa.array([3]), np.array([50]), np.arange(50, dtype="<u4")
    )
    # Three cases: corrupt magic bytes, a corrupt document ID, and a truncated file.
    for corrupted in (
        b"x" + content[1:],
        content[:12] + b"\x04" + content[13:],
        content[:-4],
    ):
        with pytest.raises(ValueError):
            token_files.decode_file(corrupted)


def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, vocabulary, plain_ids
):
    docs = with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS))
    path = str(tmp_path / "a folder")
    token_files.write_token_files(docs, path, vocabulary)
    tokenized = [
        (doc_id, plain_ids(text))
        for doc_id, text in sort_nulls_first(row[:2] for row in EDGE_CASE_DOCUMENTS)
    ]
    offsets = accumulate((len(ids) // 4 for _, ids in tokenized), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(tokenized, offsets)
    ]
    # Simulate an orphaned partial file left by a task whose executor was lost.
    (tmp_path / "a folder" / "00000000-000000-lost.tok").write_bytes(token_files.MAGIC)
    assert values(token_files.read_token_files(spark, path)) == expected
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, path, vocabulary)


def test_empty_input_reads_back_empty(spark, tmp_path, vocabulary):
    token_files.write_token_files(documents([]), str(tmp_path), vocabulary)
    assert values(token_files.read_token_files(spark, str(tmp_path))) == []


def test_token_offsets_are_contiguous_across_files(
    spark, configure, sample_dir, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    offset, expected = 0, []
    for doc_id, text in values(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = plain_ids(text)
        expected.append((doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert values(token_file_contents(spark, sample_dir)) == expected
