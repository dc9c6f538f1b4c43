"""Encoders that convert texts to embedding vectors."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np

from townvoice.functions.matrices import postings

DIMENSION = 384

Encode = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    """A text encoder. Vectors are comparable only if their encoders have the same `name`.

    `load` is called once per task, so the model never has to be serialized. It returns a function
    that maps up to `batch_size` texts to a matrix with `dimension` columns. The rows do not have
    to be L2-normalized.
    """

    name: str
    dimension: int
    load: Callable[[], Encode]
    batch_size: int = 128


def word_encoder(dimension: int = DIMENSION, count_repeats: bool = True) -> Encoder:
    """Create the default offline encoder: signed feature hashing (Weinberger et al., 2009).

    It needs no model and measures word overlap rather than semantic similarity. The first four
    bytes of a word's MD5 determine both its feature index and its sign.
    """

    def load() -> Encode:
        @lru_cache(maxsize=1 << 18)
        def hash_word(word: str) -> int:
            return int.from_bytes(
                hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4]
            )

        def encode(texts: Sequence[str]) -> np.ndarray:
            rows, term_ids, counts, vocabulary = postings(texts)
            hashes = np.fromiter(map(hash_word, vocabulary.to_pylist()), np.int64)
            feature_indices = hashes % dimension
            signs = 1.0 - 2 * (hashes // 65536 % 2)
            flat_indices = rows * dimension + feature_indices[term_ids]
            weights = signs[term_ids] * (counts if count_repeats else 1)
            return np.bincount(flat_indices, weights, len(texts) * dimension).reshape(
                -1, dimension
            )

        return encode

    name = f"{'word-counts' if count_repeats else 'word-set'}-{dimension}"
    return Encoder(name, dimension, load, batch_size=1024)


def model_digest(model_dir: str) -> str:
    """Return a short digest of the weights and tokenizer in a sentence model's directory."""
    digest = hashlib.sha256()
    for name in ("model.onnx", "tokenizer.json"):
        with Path(model_dir, name).open("rb") as file:
            digest.update(hashlib.file_digest(file, "sha256").digest())
    return digest.hexdigest()[:16]


def sentence_encoder(
    model_dir: str,
    dimension: int = DIMENSION,
    max_tokens: int = 256,
    digest: str | None = None,
) -> Encoder:
    """Create an encoder from a pretrained ONNX sentence model, with mean pooling over tokens.

    `model_dir` must exist on every executor (``spark-submit --archives`` can ship it) and contain
    ``model.onnx`` and ``tokenizer.json``. Texts longer than `max_tokens` are encoded in windows
    rather than truncated. Requires the ``onnxruntime`` and ``tokenizers`` packages.

    The encoder name includes a content digest, so different models at the same path get different
    names. Pass the `model_digest` as `digest` if the directory exists only on the executors.
    """
    inference_batch_size = 32

    def load() -> Encode:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

        def sum_token_embeddings(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
            feed = {
                node.name: inputs.get(node.name, 0 * ids) for node in model.get_inputs()
            }
            return (model.run(None, feed)[0] * mask[:, :, None]).sum(axis=1)

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows = [
                (row, window.ids)
                for row, encoding in enumerate(map(tokenizer.encode, texts))
                for window in (encoding, *encoding.overflowing)
            ]
            # Batch windows of similar length together to minimize padding.
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), dimension))
            for start in range(0, len(windows), inference_batch_size):
                rows, ids = zip(
                    *windows[start : start + inference_batch_size], strict=True
                )
                np.add.at(sums, list(rows), sum_token_embeddings(ids))
            return sums

        return encode

    name = f"sentence-model-{digest or model_digest(model_dir)}-{max_tokens}"
    return Encoder(name, dimension, load, batch_size=1024)
