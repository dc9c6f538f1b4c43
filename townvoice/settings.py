"""Select the encoder and generator from the Spark session config."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from townvoice.models.encoders import Encoder, model_digest, sentence_encoder
from townvoice.models.generators import (
    Generator,
    extractive_generator,
    hosted_generator,
)

SENTENCE_MODEL = "spark.townvoice.sentenceModel"
GENERATOR_URL = "spark.townvoice.generator.url"
GENERATOR_MODEL = "spark.townvoice.generator.model"
GENERATOR_KEY_VARIABLE = "spark.townvoice.generator.keyVariable"


def get_sentence_model(spark: SparkSession) -> Encoder | None:
    """Return the sentence encoder for the configured executor-side directory, or None if unset."""
    model_dir = spark.conf.get(SENTENCE_MODEL, None)
    if not model_dir:
        return None

    def compute_digest(_) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"digest": [model_digest(model_dir)]})

    (digest,) = (
        spark.range(0, 1, 1, 1).mapInArrow(compute_digest, "digest string").first()
    )
    return sentence_encoder(model_dir, digest=digest)


def get_generator(spark: SparkSession) -> Generator:
    """Return the configured hosted generator, defaulting to the offline extractive generator."""
    url = spark.conf.get(GENERATOR_URL, None)
    if not url:
        return extractive_generator()
    model = spark.conf.get(GENERATOR_MODEL)
    key_variable = spark.conf.get(GENERATOR_KEY_VARIABLE)
    return hosted_generator(url, model, key_variable)
