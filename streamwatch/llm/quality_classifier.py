"""Grade document quality with ordinal regression on hashed text features.

The features are word presence, relative frequencies of word shapes (such as ``Aa,`` or ``A!!``)
and lexical diversity. The model is fitted on a bounded sample of the rated documents and then
scores all documents in one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from streamwatch.llm import arrays
from streamwatch.llm.batches import map_text_chunks, sanitize_text
from streamwatch.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from streamwatch.llm.words import hash_words, normalize_words, split_words
from streamwatch.workspace import scratch

MAX_ROWS = 30_000
MAX_FEATURES = 10_000_000

_NUM_HASH_BUCKETS = 1 << 22
_WORD_SHAPE_PATTERNS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "9"),
)
_LEXICAL_DIVERSITY_BINS = 10
# Upweight style features: a text has hundreds of word features but only one shape distribution
# and one diversity feature.
_STYLE_WEIGHT = 4.0


def train_quality_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_ROWS,
    max_features: int = MAX_FEATURES,
) -> OrdinalModel:
    """Fit the model on ratings with ``doc_id`` and an integer ``grade``, where higher is better.

    The training sample is the first ``max_rows`` rated documents ordered by id hash, further capped
    at ``max_features`` features in total. Individual documents are never truncated.

    Ratings with nulls are dropped, and multiple ratings of a document are reduced to the lowest.
    """
    sample_key = xxhash64("doc_id").alias("lot")
    min_ratings = (
        ratings.select("doc_id", "grade").dropna().groupBy("doc_id").min("grade")
    )
    sampled_ratings = (
        min_ratings.toDF("doc_id", "grade").orderBy(sample_key).limit(max_rows)
    )
    features = map_text_chunks(
        _extract_arrow_features,
        "slots array<int>, values array<float>",
        sanitize_text("text"),
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .select(sample_key, "grade", features.alias("features"))
        .select("lot", "grade", "features.*", size("features.slots").alias("size"))
        .dropDuplicates()
    )
    with scratch(docs.sparkSession) as store:
        sample = store(sample, "rated-sample")
        sizes = (
            sample.groupBy("lot")
            .agg(F.sum("size").alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        excess_keys = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_features
        ]
        table = (
            sample.filter(col("lot") < int(excess_keys[0]))
            if len(excess_keys)
            else sample
        ).toArrow()
    table = table.sort_by("lot")
    indices, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")
    )
    rows = SparseRows(
        indices, values, arrays.lengths_to_offsets(table["size"].to_numpy())
    )
    return fit_ordinal(rows, table["grade"].to_numpy(), _NUM_HASH_BUCKETS)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each document.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least
    ``min_probability``. The default makes keeping a bad document as costly as dropping three good
    ones.

    Returns one row per input row, including duplicates and null ids. Text that is null or has no
    words gets the lowest grade with probability 1. A model trained on no ratings returns null for
    both scores and keeps every document.
    Text is never truncated, other columns are ignored, and empty input yields empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        grades = model_bc.value.grades
        features = extract_text_features(texts)
        if not len(grades):
            nulls = pa.nulls(len(texts), pa.float64())
            return arrays.to_struct_array(expected_grade=nulls, tail_probability=nulls)
        tail_probs = model_bc.value.reach_chances(features)
        tail_probs[np.diff(features.bounds) == 0, 1:] = 0
        return arrays.to_struct_array(
            expected_grade=(tail_probs[:, :-1] - tail_probs[:, 1:]) @ grades,
            tail_probability=tail_probs[:, np.searchsorted(grades, min_grade)],
        )

    scores = map_text_chunks(
        score_texts,
        "expected_grade double, tail_probability double",
        sanitize_text("text"),
    )
    is_kept = coalesce(col("graded.tail_probability") >= min_probability, lit(True))
    return docs.select("doc_id", scores.alias("graded")).select(
        "doc_id", "graded.*", is_kept.alias("kept")
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return a sparse row of hashed features per text; the row is empty if it has no words."""
    words = split_words(texts)
    doc_indices = arrays.segment_ids(words.bounds)
    n_words = np.diff(words.bounds)

    def count_features(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            doc_indices * _NUM_HASH_BUCKETS + _hash_feature_names(names)[words.codes]
        )
        run_offsets = arrays.run_offsets(keys)
        return keys[run_offsets[:-1]], np.diff(run_offsets)

    word_keys, _ = count_features(normalize_words(words.vocabulary))
    shape_keys, shape_counts = count_features(_get_word_shapes(words.vocabulary))
    nonempty_docs = np.flatnonzero(n_words)
    diversity_bins = (
        _LEXICAL_DIVERSITY_BINS
        * np.bincount(word_keys // _NUM_HASH_BUCKETS)[nonempty_docs]
        // n_words[nonempty_docs]
    )
    diversity_indices = _hash_feature_names(
        [f"variety {level}" for level in range(_LEXICAL_DIVERSITY_BINS + 1)]
    )

    keys = np.concatenate(
        [
            word_keys,
            shape_keys,
            nonempty_docs * _NUM_HASH_BUCKETS + diversity_indices[diversity_bins],
        ]
    )
    values = np.concatenate(
        [
            np.ones(len(word_keys)),
            _STYLE_WEIGHT * shape_counts / n_words[shape_keys // _NUM_HASH_BUCKETS],
            np.full(len(nonempty_docs), _STYLE_WEIGHT),
        ]
    )
    order = np.argsort(keys, kind="stable")
    offsets = arrays.lengths_to_offsets(
        np.bincount(keys // _NUM_HASH_BUCKETS, minlength=len(texts))
    )
    return SparseRows(
        (keys[order] % _NUM_HASH_BUCKETS).astype(np.int32),
        values[order].astype(np.float32),
        offsets,
    )


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    indices, values, offsets = extract_text_features(texts)
    return arrays.to_struct_array(
        slots=arrays.to_list_array(indices, offsets),
        values=arrays.to_list_array(values, offsets),
    )


def _get_word_shapes(words: list[str]) -> list[str]:
    shapes = pa.array(words, pa.string())
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return [f"shape {shape}" for shape in shapes.to_numpy(zero_copy_only=False)]


def _hash_feature_names(names: list[str]) -> np.ndarray:
    return (hash_words(names) % _NUM_HASH_BUCKETS).astype(np.int64)
