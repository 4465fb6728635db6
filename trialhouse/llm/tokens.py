"""Tokenize text into token IDs, stored as binary values of little-endian uint32 integers."""

import os
import string
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from trialhouse.llm.tasks import Batches, slice_by_text_bytes

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_CALL_TEXTS = 2048
_LONGEST_CACHED_WORD = 32
_CACHED_WORDS = 900_000
# A full cache evicts its newest entries. Frequent words tend to appear early, so they stay cached.
_KEPT_WORDS = 750_000
_CACHE_CHUNKS = 256
_JOINED_WORDS = 256

_PROBE_WORDS = (
    "Word",
    "it's",
    "'s",
    "42",
    "3.",
    "(",
    "É",
    "\N{COMBINING TILDE}",
    "ΟΣ",
    "語",
    "",
)
_PROBES = [
    *map("".join, product(_PROBE_WORDS, string.whitespace, _PROBE_WORDS)),
    *map("".join, product(("Word", "ÉA"), string.punctuation, ("", "."))),
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and end-of-document token ID, serialized to executors."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def encode(self, batches: Batches):
        """Tokenize batches from :func:`select_valid_text` into ``(doc_ids, lengths, ids)`` chunks.

        ``ids`` concatenates the token IDs of the documents, each terminated by ``end_id``.
        """
        encoder = _get_encoder(self.definition)
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], _CHUNK_BYTES):
                ids, end_offsets = encoder.encode(batch["text"][row_slice])
                lengths = np.diff(end_offsets, prepend=0) + 1
                yield batch["doc_id"][row_slice], lengths, np.insert(
                    ids, end_offsets, self.end_id
                )


def select_valid_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"))


def ids_to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split token IDs into a zero-copy binary array with ``lengths`` tokens per value."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word when this does not change the output.

    Caching is safe for tokenizers that drop whitespace, lowercase and split on punctuation. Probe
    texts detect this behavior; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task, so keep the library from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = _end_of_word_mask(self._tokenizer)
        self._cache = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()
        self._by_word = self._by_words(
            pa.array(_PROBES)
        ).to_pylist() == self._encode_each(_PROBES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the end offset of each text."""
        encoded = self._by_words(texts) if self._by_word else self._encode_apart(texts)
        end_offsets = _get_offsets(encoded)[1:] // ID_TYPE.itemsize
        return (
            np.frombuffer(encoded.buffers()[2], ID_TYPE, end_offsets[-1]),
            end_offsets,
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(
            words.dictionary.cast(pa.large_string())
        ).dictionary_encode()
        part_ids = self._look_up(parts.dictionary).take(parts.indices)
        word_ids = _with_offsets(part_ids, _get_offsets(part_ids)[::2]).take(
            words.indices
        )
        return _with_offsets(
            word_ids, _get_offsets(word_ids)[word_lists.offsets.to_numpy()]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, cached in Arrow to avoid Python object overhead."""
        hit_indices = pc.index_in(self._cache["word"], value_set=words)
        id_chunks = self._cache["ids"].filter(hit_indices.is_valid()).chunks
        positions = [hit_indices.drop_null().to_numpy()]
        miss_indices = np.delete(np.arange(len(words)), positions[0])
        is_alpha = pc.utf8_is_alpha(words.take(miss_indices)).to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_alpha, self._encode_joined),
            (~is_alpha, self._encode_apart),
        ):
            if mask.any():
                positions.append(miss_indices[mask])
                new_words = words.take(positions[-1])
                id_chunks.append(encode(new_words))
                self._remember(new_words, id_chunks[-1])
        order = np.empty(len(words), np.int64)
        order[np.hstack(positions)] = np.arange(len(words))
        return pa.concat_arrays(id_chunks).take(order)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        is_short = pc.less_equal(pc.utf8_length(words), _LONGEST_CACHED_WORD)
        new_entries = pa.table({"word": words, "ids": ids}).filter(is_short)
        self._cache = pa.concat_tables([self._cache, new_entries])
        if len(self._cache) > _CACHED_WORDS:
            self._cache = self._cache[:_KEPT_WORDS]
        if self._cache["word"].num_chunks > _CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in space-joined batches to amortize the per-text overhead.

        The IDs are split at end-of-word tokens. Falls back to encoding each word separately
        unless there is one such token per word.
        """
        if not self._ends_word.any():
            return self._encode_apart(words)
        group_offsets = np.append(np.arange(0, len(words), _JOINED_WORDS), len(words))
        groups = pa.LargeListArray.from_arrays(group_offsets, words)
        texts = pc.binary_join(groups, pa.scalar(" ", words.type)).to_pylist()
        encoded = b"".join(self._encode_each([text])[0] for text in texts)
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(encoded, ID_TYPE)]) + 1
        )
        if len(end_offsets) != len(words):
            return self._encode_apart(words)
        buffers = [
            None,
            pa.py_buffer(np.append(0, end_offsets) * ID_TYPE.itemsize),
            pa.py_buffer(encoded),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_apart(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _CALL_TEXTS)
            for encoding in encode(
                texts[start : start + _CALL_TEXTS], add_special_tokens=False
            )
        ]


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token ID, of the tokens with the model's end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _with_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return an array that shares the data buffer of ``values`` but uses the given offsets."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(offsets) - 1, buffers)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercased stem and trailing punctuation.

    ``Word?!`` becomes ``word`` and ``?!``. Unless its stem is alphabetic and ends in an ASCII
    letter, a word is left unchanged and its second part is empty.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    ends_in_ascii = pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    is_splittable = pc.and_(pc.utf8_is_alpha(stems), ends_in_ascii)
    normalized = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    offsets = np.repeat(_get_offsets(normalized), 2)[:-1]
    offsets[1::2] += pc.if_else(
        is_splittable, *map(pc.binary_length, (stems, words))
    ).to_numpy()
    return _with_offsets(normalized, offsets)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker so that its word cache is reused across tasks."""
    return _CachingEncoder(definition)
