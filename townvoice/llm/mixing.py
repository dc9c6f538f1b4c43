"""Mixing sources to target weights by systematic sampling, with built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from townvoice.llm.rows import (
    WHITESPACE_CHARS,
    join_source_rows,
    row_fingerprint,
    text_or_empty,
    with_prefix_sums,
)
from townvoice.operators.distribution import lookup_join, spread
from townvoice.sources.workspace import materialize

# Expected copies are summed as whole multiples of 1/_ONE_COPY, so that no order of adding matters.
_ONE_COPY = 1 << 40


@dataclass(frozen=True)
class MixConfig:
    """How much of each source a mix takes.

    `weights` maps sources to weights, with 0 for those it leaves out. A sequence is dealt to the
    sources in their order, null last, and starts over when it runs out. The mix has `volume` times
    as many words as the corpus, but repeats no source more than `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures can be negative"
            )


def _assign_weights(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        named = {
            name: float(w) for name, w in recipe.weights.items() if name is not None
        }
        table = create_map(*(lit(part) for entry in named.items() for part in entry))
        weight = when(
            col("source").isNull(), float(recipe.weights.get(None, 0))
        ).otherwise(try_element_at(table.cast("map<string, double>"), "source"))
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    turn = (col("rank") % len(recipe.weights)).cast("int")
    weight = get(lit([float(weight) for weight in recipe.weights]), turn)
    return materialize(ranked.withColumn("weight", weight).drop("rank"))


def source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each ``source`` of rows that have a ``size``, with ``source_size``, ``weight``, ``target``.

    What a source can't supply within `max_epochs` is shared among the others by weight, until no
    target is above its limit. That ends at ``min(limit, level * weight)`` for one common level.
    Sources fill up in the order of limit per weight, so prefix sums find the level in one go.
    """
    sources = materialize(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _assign_weights(sources, recipe)
    words, all_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    weight = col("weight")
    limit = col("source_size") * float(recipe.max_epochs)
    filling = with_prefix_sums(
        sources.filter(weight > 0),
        [limit / weight, "source"],
        full_size=col("source_size"),
        full_weight=weight,
    )
    words_left = recipe.volume * (words or 0) - col("full_size") * float(
        recipe.max_epochs
    )
    weight_left = greatest((all_weight or 0.0) - col("full_weight"), weight)
    (level,) = filling.agg(F.max(words_left / weight_left)).first()
    return sources.withColumn("target", least(limit, weight * (level or 0.0)))


def plan_mix(docs: DataFrame, recipe: MixConfig, source: str = "source") -> DataFrame:
    """For each row of `docs`, how many ``copies`` of it the mix takes.

    The other columns are ``doc_id``, ``row_key``, ``size`` (words between blanks) and those of
    `source_targets`. Every document of a source expects ``target / source_size`` copies. These are
    summed along the source from one random offset, and a document is taken once for every whole
    number that its stretch crosses. Documents are lined up by size, so the words taken from a
    source miss its target by less than its longest document.

    Null is a source like any other. A null text has size 0, and a source without words gives
    nothing. Repeated rows are drawn one by one. The same rows and recipe give the same mix.
    """
    sized = materialize(
        spread(docs).select(
            "doc_id",
            row_fingerprint(docs).alias("row_key"),
            col(source).cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))
            .cast("long")
            .alias("size"),
        )
    )
    null_safe = struct("source")
    targets = source_targets(sized, recipe).withColumn("key", null_safe).drop("source")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rated = lookup_join(
        sized.withColumn("key", null_safe), targets, ["key"], "row_key"
    ).withColumn("expected", (rate * _ONE_COPY).cast("decimal(28, 0)"))
    order = [desc("size"), "doc_id", "row_key"]
    summed = with_prefix_sums(rated, order, within="source", before=col("expected"))

    offset = pmod(xxhash64(lit(recipe.seed), "source"), lit(_ONE_COPY))
    past_boundary = ((col("before") + offset) % _ONE_COPY).cast("long")
    crossed = floor((past_boundary + col("expected").cast("long")) / _ONE_COPY)
    return summed.withColumn("copies", crossed).drop("key", "expected", "before")


def mix_sources(
    docs: DataFrame, recipe: MixConfig, source: str = "source"
) -> DataFrame:
    """The rows of `docs`, each as often as `plan_mix` says."""
    taken = (
        plan_mix(docs, recipe, source)
        .filter(col("copies") > 0)
        .select("row_key", "copies")
    )
    fetched = join_source_rows(materialize(taken), docs, "copies")
    return fetched.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
