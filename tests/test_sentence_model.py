"""Tests for the sentence model adapter, using a stub ONNX model that looks up token embeddings."""

import shutil

import numpy as np
import pytest
from townvoice.models.encoders import sentence_encoder

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

TOKENS = {"[UNK]": 0, "pizza": 1, "slow": 2}
TOKEN_VECTORS = (
    np.random.default_rng(0).normal(size=(len(TOKENS), 384)).astype(np.float32)
)
FLOAT, INT64 = 1, 7


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def encode_value_info(name: bytes, element_type: int) -> bytes:
    return message((1, name), (2, message((1, message((1, element_type))))))


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("lookup", numbered=False)
    embedding_table = message(
        (1, len(TOKENS)), (1, 384), (2, FLOAT), (8, b"t"), (9, TOKEN_VECTORS.tobytes())
    )
    gather_node = message((1, b"t"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather"))
    input_names = b"input_ids", b"attention_mask", b"token_type_ids"
    inputs = [(11, encode_value_info(name, INT64)) for name in input_names]
    graph = message(
        (1, gather_node),
        (2, b"lookup"),
        (5, embedding_table),
        *inputs,
        (12, encode_value_info(b"tokens", FLOAT))
    )
    (directory / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(TOKENS, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(directory / "tokenizer.json"))
    return str(directory)


def test_encoder_uses_all_tokens_of_long_text_and_ignores_padding(model_dir):
    encode = sentence_encoder(model_dir, max_tokens=4).load()
    vectors = encode(["pizza " * 200 + "slow", "", "slow"])
    token_counts = np.array([[0, 200, 1], [0, 0, 0], [0, 0, 1]])
    assert np.allclose(vectors, token_counts @ TOKEN_VECTORS, atol=1e-3)


def test_encoder_name_depends_on_content_not_location(model_dir, tmp_path):
    copied_dir = shutil.copytree(model_dir, tmp_path / "elsewhere" / "lookup")
    name = sentence_encoder(model_dir).name
    assert sentence_encoder(str(copied_dir)).name == name
    assert sentence_encoder(model_dir, max_tokens=4).name != name
    weights = (copied_dir / "model.onnx").read_bytes()
    updated_weights = weights.replace(
        TOKEN_VECTORS.tobytes(), TOKEN_VECTORS[::-1].tobytes()
    )
    (copied_dir / "model.onnx").write_bytes(updated_weights)
    assert sentence_encoder(str(copied_dir)).name != name
