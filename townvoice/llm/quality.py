"""Train a text quality classifier on labelled documents and use it to filter training data."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from townvoice.llm import arrays
from townvoice.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from townvoice.llm.words import NON_NEWLINE, Words, map_texts, window_hashes
from townvoice.operators.distribution import broadcast_if_small, spread

MAX_TRAINING_ROWS = 100_000

# UTF-8 byte classes whose fraction of a text is a feature. All other bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "pause": b",;:'\"()-",
}
_BYTE_CLASS_NAMES = [*_BYTE_CLASSES, "symbol"]
_KIND_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's duplicate fraction and the relative frequency of its most common value."""
    keys = np.sort(text_indices.view(np.uint64) << 40 | hashes >> 24)
    run_starts, run_lengths = arrays.find_runs(keys)
    run_texts = (keys[run_starts] >> 40).view(np.int64)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_texts, run_lengths)
    total = np.bincount(text_indices, minlength=num_texts)
    return _safe_ratio(
        total - np.bincount(run_texts, minlength=num_texts), total
    ), _safe_ratio(max_counts, total)


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute whole-text composition and repetition features for any space-delimited language.

    The order of the features defines the feature indices in a model's terms.
    """
    num_texts = len(texts)
    words = Words.of(texts)
    lines = Words.of(texts, NON_NEWLINE)
    classes = np.frombuffer(words.data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    sizes = np.diff(words.text_bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def mean(values: np.ndarray, tokens: Words = words) -> np.ndarray:
        return _safe_ratio(
            np.diff(arrays.sizes_to_offsets(values)[tokens.bounds]), tokens.counts
        )

    features = {
        f"{name}_bytes": np.add.reduceat(
            classes == i, words.text_bounds[:-1], dtype=np.int32
        )
        / sizes
        for i, name in enumerate(_BYTE_CLASS_NAMES)
    }
    first_classes = classes[words.starts]
    last_classes = classes[words.ends - 1]
    features |= {
        "words": words.counts,
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_words": mean(
            (lengths <= 3) & (first_classes == _BYTE_CLASS_NAMES.index("lower_case"))
        ),
        "long_words": mean(lengths > 20),
        "capitalized_words": mean(
            first_classes == _BYTE_CLASS_NAMES.index("upper_case")
        ),
        "words_ending_in_symbols": mean(
            last_classes == _BYTE_CLASS_NAMES.index("symbol")
        ),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "finished_lines": mean(
            classes[lines.ends - 1] == _BYTE_CLASS_NAMES.index("full_stop"), lines
        ),
        "repeated_lines": _repetition_ratios(lines.hashes(), lines.owners, num_texts)[
            0
        ],
    }
    for size in (1, 2, 5):
        starts, ends = words.windows(size)
        ngrams = window_hashes(hashes, starts, ends) if size > 1 else hashes
        duplicate_ratio, top_ratio = _repetition_ratios(
            ngrams, words.owners[starts], num_texts
        )
        features |= {
            f"repeated_{size}_grams": duplicate_ratio,
            f"commonest_{size}_gram": top_ratio,
        }
    return features


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in _feature_matrix(texts)], pa.binary())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit an additive model on `text_features` to predict the 0/1 `label_col` column of `labels`.

    At most `max_training_rows` labelled ids are used, sampled by a hash of the id. Features are
    computed on the executors, so only about 200 bytes per row are collected to the driver.

    Labels with a null id, a null value or no matching document are ignored. Duplicate ids count
    once, using the mean label and one of their texts. With no labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    targets = valid_labels.groupBy("doc_id").agg(avg("target").alias("target"))
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    # Downsample first so that each task does not send a full-size sample to the global limit.
    downsampled = targets.filter(sample_key * targets.count() < 2 * max_training_rows)
    sample = downsampled.orderBy(sample_key, "doc_id").limit(max_training_rows)
    examples = (
        spread(docs.select("doc_id", "text"))
        .join(broadcast_if_small(sample, max_training_rows), "doc_id")
        .select(
            "doc_id", "target", map_texts(_packed_features, "binary").alias("features")
        )
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    packed, _ = arrays.from_binary_array(examples["features"].combine_chunks())
    features = packed.view(np.float64).reshape(max(len(examples), 1), -1)
    return fit_additive_model(features, examples["target"].to_numpy(), boosting)


def _score_column(model: AdditiveModel) -> Column:
    return map_texts(
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))), "double"
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, predicted from the full text alone.

    Null text is scored as an empty string. No shuffle is required.
    """
    return spread(docs).withColumn("score", _score_column(model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`."""
    return spread(docs).filter(_score_column(model) >= min_score)
