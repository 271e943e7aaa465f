"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into shards of a fixed expected size, and each
shard is sorted by descending length and packed in one pass. Every shard has roughly the same length
distribution as the corpus, so sharding adds about one sequence per shard.
"""

from __future__ import annotations

import math
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from streamwatch.llm import arrays
from streamwatch.llm.batches import (
    Batches,
    iter_sorted_groups,
    map_batches,
    iter_chunk_slices,
)
from streamwatch.llm.identity import DOC_KEY, select_keyed_texts
from streamwatch.llm.words import WordCache, split_words
from streamwatch.workspace import materialize

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_SHARD = 50_000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, digest long, piece int, start long, length long, ids binary"
)
_ROW_COLUMN = "_piece_row"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and split them into pieces that fit in a sequence.

    Returns ``doc_id``, ``digest``, ``piece``, ``start``, ``length`` and ``ids``. ``ids`` holds
    little-endian uint32 token ids, and ``start`` is the piece's token offset in its document.
    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer
    splits on and discards whitespace, and separates letters from punctuation: each distinct word
    is then encoded only once, which is several times faster.

    Null or empty text yields one piece containing only ``eos_id``. Each row is treated as a
    separate document, including duplicates and null ids, and its pieces carry its text ``digest``.
    Text is never truncated, other columns are ignored, and empty input yields empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _LazyTokenizer(tokenizer_json, by_word)
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = tokenizer_bc.value.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // sequence_length)
                doc_indices = arrays.segment_ids(
                    arrays.lengths_to_offsets(piece_counts)
                )
                piece_indices = arrays.concat_ranges(
                    np.zeros_like(piece_counts), piece_counts
                )
                starts = piece_indices * sequence_length
                lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][chunk].take(doc_indices)
                            for name in DOC_KEY
                        },
                        "piece": piece_indices.astype(np.int32),
                        "start": starts,
                        "length": lengths,
                        "ids": arrays.to_binary_array(
                            ids, arrays.lengths_to_offsets(lengths)
                        ),
                    }
                )

    return map_batches(select_keyed_texts(docs), tokenize_batches, _PIECES_SCHEMA)


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Derive the shard count from the document count, as each has at most one partial piece."""
    return max(math.ceil(docs.count() / documents_per_shard), 1)


def pack_pieces(
    pieces: DataFrame, shards: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    All other columns pass through, so drop ``ids`` first if only the assignments are needed.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Ties on length are broken by
    ``doc_id`` and ``piece``. A length outside 1 to ``sequence_length`` raises an error. If
    ``digest`` is present, documents with null or duplicate ids are spread across shards as usual.

    A shard's ``ids`` are too large for one task. If ``ids`` is present, the pieces are materialized
    eagerly, packed by length alone, and joined back to their assignments; the result reads from
    the materialized table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key_cols = [
        name for name in ("doc_id", "piece", "digest") if name in pieces.columns
    ]
    if "ids" not in pieces.columns:
        return _pack_into_shards(pieces, key_cols, shards, sequence_length)
    indexed = materialize(
        pieces.withColumn(_ROW_COLUMN, monotonically_increasing_id()), "pieces"
    )
    lengths = indexed.select(_ROW_COLUMN, *key_cols, "length")
    assignments = _pack_into_shards(
        lengths, key_cols, shards, sequence_length, _ROW_COLUMN
    )
    return indexed.join(
        assignments.select(_ROW_COLUMN, "sequence_id", "offset"), _ROW_COLUMN
    ).drop(_ROW_COLUMN)


def _pack_into_shards(
    pieces: DataFrame,
    names: list[str],
    shards: int,
    sequence_length: int,
    *tiebreak_cols: str,
) -> DataFrame:
    """Hash-partition the pieces on the ``names`` columns and ``length``, then pack each shard.

    Pieces are packed by descending length, then by ``names``, then by ``tiebreak_cols``.
    """

    def assign_sequences(batches: Batches) -> Batches:
        for shard, shard_batches in iter_sorted_groups(batches, "sequence_id"):
            best_fit = BestFitIndex(sequence_length)
            for batch in shard_batches:
                lengths = batch["length"].to_numpy().tolist()
                local_ids, offsets = np.array(
                    [best_fit.place(length) for length in lengths]
                ).T
                batch = batch.drop_columns("sequence_id")
                batch = batch.append_column(
                    "sequence_id", pa.array(local_ids * shards + shard)
                )
                yield batch.append_column("offset", pa.array(offsets))

    # Before packing, sequence_id holds the shard id; afterwards, the shard is sequence_id % shards.
    shard = pmod(xxhash64(*names, "length"), lit(shards))
    sharded = pieces.withColumn("sequence_id", shard).repartitionById(
        shards, col("sequence_id").cast("int")
    )
    ordered = sharded.sortWithinPartitions(
        "sequence_id", desc("length"), *names, *tiebreak_cols
    )
    return map_batches(
        ordered,
        assign_sequences,
        sharded.withColumn("offset", col("sequence_id")).schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class BestFitIndex:
    """Index of sequences by remaining capacity, with a segment tree for best-fit lookups.

    Leaf ``r`` holds ``r`` if any sequence has exactly that capacity left, and each internal node
    holds the maximum of its children. Placement is O(log sequence_length), regardless of the
    number of open sequences. Ties go to the most recently updated sequence.
    """

    def __init__(self, sequence_length: int) -> None:
        self._sequence_length = sequence_length
        self._leaves = 1 << sequence_length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(sequence_length)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence id and offset."""
        if not 0 < length <= self._sequence_length:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_id = self._by_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._sequence_length
            sequence_id = self._opened
            self._opened += 1
        if capacity > length:
            self._by_room[capacity - length].append(sequence_id)
            self._refresh(capacity - length)
        return sequence_id, self._sequence_length - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._by_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


class _LazyTokenizer:
    """A tokenizer that is initialized on first use and cached for the lifetime of the worker."""

    _WORDS_PER_CALL = 500

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._definition = tokenizer_json
        self._by_word = by_word
        self._memo: WordCache[bytes] = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if not self._by_word:
            return self._encode_strings(texts.to_pylist())
        words = split_words(texts, detach_stops=True)
        encoded_vocab = self._memo.look_up(words.vocabulary, self._encode_words)
        encoded_words = pa.array(encoded_vocab, pa.large_binary()).take(words.codes)
        data, offsets = arrays.to_flat_bytes(encoded_words)
        return (
            data.view(_TOKEN_ID_DTYPE),
            offsets[words.bounds] // _TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            tokenizer.add_special_tokens(["\n"])
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens that have the end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            mask[list(vocabulary.values())] = [
                token.endswith(suffix) for token in vocabulary
            ]
        return mask

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([string], add_special_tokens=False)[0].ids for string in strings
        ]
        flat_ids = np.fromiter(chain.from_iterable(id_lists), _TOKEN_ID_DTYPE)
        return flat_ids, arrays.lengths_to_offsets([len(ids) for ids in id_lists])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, grouping alphabetic words together for the fast path."""
        sorted_words = sorted(words, key=str.isalpha)
        encoded = {}
        for start in range(0, len(sorted_words), self._WORDS_PER_CALL):
            batch = sorted_words[start : start + self._WORDS_PER_CALL]
            ids, offsets = self._encode_plain(batch) or self._encode_separated(batch)
            encoded.update(
                zip(
                    batch, arrays.to_binary_array(ids, offsets).to_numpy(False).tolist()
                )
            )
        return list(map(encoded.get, words))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words without a separator token, splitting on end-of-word tokens instead.

        Returns None unless every word is alphabetic and yields one end-of-word token.
        """
        if not (all(map(str.isalpha, words)) and self._ends_word.any()):
            return None
        ids, _ = self._encode_strings([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, np.append(0, ends)) if len(ends) == len(words) else None

    def _encode_separated(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with a newline separator token, which never occurs inside a word."""
        ids, _ = self._encode_strings(["\n".join(words) + "\n"])
        is_end = ids == self._tokenizer.token_to_id("\n")
        return ids[~is_end], np.append(
            0, np.flatnonzero(is_end) - np.arange(len(words))
        )
