"""Model star ratings as a global mean plus a business effect and a user effect.

This is the baseline predictor of Koren (2008). It separates business quality from user rating
bias, and predicts how a given user would rate a given business.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, zeroifnull

from townvoice.functions.ratings import MAX_STARS, MIDDLE_STARS, MIN_STARS, clip
from townvoice.operators.distribution import Salting, lookup_join, task_count
from townvoice.operators.documents import distinct_reviews
from townvoice.sources.tables import Table
from townvoice.sources.workspace import cached, materialize

_EFFECT_KEYS = ("business_id", "user_id")
_PASSES_PER_CHECKPOINT = 3
_MIN_PAIRS_PER_TASK = 20_000


def distinct_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews with a non-null business, user and star rating."""
    return distinct_reviews(
        reviews.dropna(subset=[*_EFFECT_KEYS, "stars"]), *_EFFECT_KEYS, "date", "stars"
    )


@contextmanager
def _effects_joiner(
    pairs: DataFrame, side: str, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins effects on `side` to the pre-partitioned, cached ratings."""
    (other_key,) = set(_EFFECT_KEYS) - {side}
    salting = Salting.measure(pairs, [side], other_key)
    with cached(salting.place(pairs, tasks)) as partitioned:
        yield lambda effects: salting.join(
            partitioned, effects[side, "effect"].hint("shuffle_hash")
        )


@dataclass(frozen=True)
class RatingEffects:
    """The global `mean` rating, and the ``effect`` and raw statistics of each business and user."""

    mean: float
    businesses: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, passes: int = 10, damping: float = 5.0
    ) -> "RatingEffects":
        """Fit business and user effects with `passes` iterations of alternating least squares.

        `damping` shrinks an effect towards 0, like adding that many average reviews. Each half of
        a pass joins one side's effects to the ratings, salting skewed business or user keys.
        """
        if passes < 1:
            raise ValueError("at least one pass is needed")
        pairs = materialize(
            reviews.groupBy(*_EFFECT_KEYS).agg(
                count("*").alias("n"), F.sum("stars").alias("stars")
            )
        )
        global_mean = coalesce(F.sum("stars") / F.sum("n"), lit(float(MIDDLE_STARS)))
        mean, num_pairs = pairs.agg(global_mean, count("*")).first()
        tasks = min(task_count(reviews), num_pairs // _MIN_PAIRS_PER_TASK + 1)

        def solve_effects(side: str, pairs_with_other_effect: DataFrame) -> DataFrame:
            residual_sum = F.sum(col("stars") - col("n") * (mean + col("effect")))
            return pairs_with_other_effect.groupBy(side).agg(
                F.sum("n").alias("rated_reviews"),
                (F.sum("stars") / F.sum("n")).alias("avg_stars"),
                (residual_sum / (F.sum("n") + damping)).alias("effect"),
            )

        businesses = solve_effects("business_id", pairs.withColumn("effect", lit(0.0)))
        with (
            _effects_joiner(pairs, "business_id", tasks) as with_business_effect,
            _effects_joiner(pairs, "user_id", tasks) as with_user_effect,
        ):
            for iteration in range(1, passes):
                users = solve_effects("user_id", with_business_effect(businesses))
                businesses = solve_effects("business_id", with_user_effect(users))
                if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes - 1:
                    businesses = materialize(businesses)
            return cls(
                mean,
                businesses,
                solve_effects("user_id", with_business_effect(businesses)),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingEffects":
        """Load the model that `save` wrote to `path`."""
        model_df = Table(spark, path).read()
        businesses, users = (
            model_df.select(side, "effect").dropna() for side in _EFFECT_KEYS
        )
        mean = model_df.filter(isnull("business_id") & isnull("user_id")).first()[
            "effect"
        ]
        return cls(mean, businesses, users)

    def save(self, path: str) -> None:
        """Save the model as one table, storing the mean in the row where both ids are null."""
        spark = self.users.sparkSession
        model_df = spark.range(0, 1, 1, 1).select(lit(self.mean).alias("effect"))
        for effects in (self.businesses, self.users):
            model_df = model_df.unionByName(effects, allowMissingColumns=True)
        Table(spark, path).replace(model_df)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Businesses and users unseen in training have zero effect."""
        joined = reviews
        for side, effects in zip(
            _EFFECT_KEYS, (self.businesses, self.users), strict=True
        ):
            effect_lookup = effects.select(side, col("effect").alias(f"{side}_effect"))
            joined = lookup_join(joined, effect_lookup, [side], "review_id")
        stars = sum(
            (zeroifnull(f"{side}_effect") for side in _EFFECT_KEYS), lit(self.mean)
        )
        predicted = clip(stars, MIN_STARS, MAX_STARS).alias("predicted_stars")
        return joined.select(*reviews.columns, predicted)


def adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Return each business's raw mean rating and ``adjusted_stars``, corrected for user bias."""
    model = RatingEffects.fit(distinct_rated_reviews(reviews))
    adjusted = model.businesses.withColumn("adjusted_stars", model.mean + col("effect"))
    return adjusted.drop("effect")
