"""KPIs for businesses, chains, categories and markets.

Reviews are first aggregated to one row of stats per business. Map-side partial aggregation absorbs
skew, so a business with a third of all reviews costs no more to shuffle than any other. Only the
aggregated stats are joined to listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping,
    isnull,
    lit,
    month,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from townvoice.functions.listings import is_open, primary_category, town
from townvoice.functions.ratings import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    percent,
    sentiment,
    round_stars,
)
from townvoice.functions.text import null_if_empty
from townvoice.operators.distribution import lookup_join
from townvoice.operators.documents import distinct_reviews

UNKNOWN = "(unknown)"
EVERYWHERE = "(all)"
KPI_COLUMNS = (
    "total_reviews",
    "avg_stars",
    "pos_cnt",
    "neu_cnt",
    "neg_cnt",
    "pos_pct",
    "neg_pct",
)

# Stored ratings use half-star increments, so rounding explains a gap of up to a quarter star.
ROUNDING_GAP = 0.25

_REVIEW_STAT_COLUMNS = (
    "total_reviews",
    "rated",
    "star_sum",
    "pos_cnt",
    "neu_cnt",
    "neg_cnt",
)


def aggregate_review_stats() -> list[Column]:
    """Return additive aggregates over rows with ``stars``, which `sum_review_stats` can roll up."""
    sentiment_counts = [
        count_if(sentiment() == label) for label in (POSITIVE, NEUTRAL, NEGATIVE)
    ]
    measures = [count("*"), count("stars"), F.sum("stars"), *sentiment_counts]
    return [
        measure.alias(name)
        for measure, name in zip(measures, _REVIEW_STAT_COLUMNS, strict=True)
    ]


def sum_review_stats() -> list[Column]:
    """Return aggregates that roll up review stats from finer-grained groups."""
    return [F.sum(name).alias(name) for name in _REVIEW_STAT_COLUMNS]


def negate_review_stats() -> list[Column]:
    """Return negated stats, which retract their reviews when summed by `sum_review_stats`."""
    return [(-col(name)).alias(name) for name in _REVIEW_STAT_COLUMNS]


def mean_stars() -> Column:
    """Return the mean star rating from review stats, or null if there are no ratings."""
    return try_divide("star_sum", "rated").alias("avg_stars")


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate raw reviews or review documents by ``business_id``, including the null key."""
    return reviews.groupBy("business_id").agg(*aggregate_review_stats())


def _distinct_review_stats(reviews: DataFrame) -> DataFrame:
    return business_review_stats(distinct_reviews(reviews, "business_id", "stars"))


def derive_kpis(stats: DataFrame) -> DataFrame:
    """Derive the `KPI_COLUMNS` from review stats, defaulting to 0 where there is no data."""
    return stats.fillna(0, list(_REVIEW_STAT_COLUMNS)).withColumns(
        {
            "avg_stars": coalesce(mean_stars(), lit(0.0)),
            "pos_pct": percent("pos_cnt", "total_reviews"),
            "neg_pct": percent("neg_cnt", "total_reviews"),
        }
    )


def business_kpis(reviews: DataFrame) -> DataFrame:
    """Compute KPIs for each reviewed business id, without deduplicating reviews."""
    stats = business_review_stats(reviews.filter(col("business_id").isNotNull()))
    return derive_kpis(stats).select("business_id", *KPI_COLUMNS)


def _business_names(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", col("name").alias("business_name")).dropna()


def business_kpis_by_name(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute KPIs per exact business name, combining all ``locations`` of a chain."""
    chain_stats = (
        business_review_stats(reviews)
        .join(_business_names(businesses), "business_id")
        .groupBy("business_name")
        .agg(count("*").alias("locations"), *sum_review_stats())
    )
    return derive_kpis(chain_stats).select("business_name", "locations", *KPI_COLUMNS)


def customer_reach(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the review row count and approximate distinct reviewer count per business name.

    Theta sketches are exact up to 8,192 users and within about 1% beyond that. They depend only on
    the set of users, and a chain's per-location sketches merge without rescanning the reviews.
    """
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    lg_nom_entries = 13
    per_location = reviews.groupBy("business_id").agg(
        count("*").alias("rows"),
        theta_sketch_agg(user_hash, lg_nom_entries).alias("authors"),
    )
    return (
        per_location.join(_business_names(businesses), "business_id")
        .groupBy("business_name")
        .agg(
            F.sum("rows").alias("total_reviews"),
            theta_sketch_estimate(theta_union_agg("authors", lg_nom_entries)).alias(
                "reviewers"
            ),
        )
    )


def profile_columns() -> list[Column]:
    """Return the listing attributes shown on the dashboard."""
    return [
        col("name").alias("business_name"),
        concat("city", lit(", "), "state").alias("location"),
        primary_category(),
        col("address"),
        is_open().alias("is_open"),
    ]


def business_dashboard(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each listing's profile with KPIs computed from review rows, not its stored values."""
    kpis = derive_kpis(
        businesses.join(business_review_stats(reviews), "business_id", "left")
    )
    filled_stars = round_stars("avg_stars").alias("filled_stars")
    return kpis.select("business_id", *profile_columns(), *KPI_COLUMNS, filled_stars)


def review_coverage(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with listing, review and orphan review counts, plus coverage ratios."""
    listings = businesses.select("business_id", lit(True).alias("listed"))
    joined = listings.join(
        reviews.groupBy("business_id").count(), "business_id", "full"
    )
    totals = joined.agg(
        count("listed").alias("business_count"),
        zeroifnull(F.sum("count")).alias("review_count"),
        zeroifnull(F.sum(when(isnull("listed"), col("count")))).alias("orphan_reviews"),
        count_if(col("listed") & (col("count") > 0)).alias("reviewed_businesses"),
    )
    return totals.withColumns(
        {
            "reviewed_pct": try_divide(
                100.0 * col("reviewed_businesses"), "business_count"
            ),
            "reviews_per_business": try_divide("review_count", "business_count"),
        }
    )


def listing_rating_drift(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each listing's stored rating and review count (used by search) to actual values."""
    actual_count = zeroifnull("total_reviews")
    gap = mean_stars() - col("stars")
    return businesses.join(
        _distinct_review_stats(reviews), "business_id", "left"
    ).select(
        "business_id",
        col("review_count").alias("stored_count"),
        actual_count.alias("actual_count"),
        (actual_count - col("review_count")).alias("count_gap"),
        col("stars").alias("stored_stars"),
        mean_stars().alias("actual_stars"),
        gap.alias("rating_gap"),
        coalesce(F.abs(gap) > ROUNDING_GAP, mean_stars().isNotNull()).alias(
            "rating_stale"
        ),
    )


def category_kpis(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute KPIs per category, counting each listing under all of its categories."""
    categories = transform(split("categories", ","), lambda category: trim(category))
    category_stats = (
        businesses.join(_distinct_review_stats(reviews), "business_id", "left")
        .withColumn("category", explode(array_except(categories, lit([""]))))
        .groupBy("category")
        .agg(
            count("*").alias("business_count"),
            count_if(is_open()).alias("open_count"),
            *sum_review_stats(),
        )
    )
    count_cols = ["business_count", "open_count", "total_reviews"]
    return derive_kpis(category_stats).select(
        "category", *count_cols, mean_stars(), "pos_pct", "neg_pct"
    )


def market_sentiment_rollup(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Roll up KPIs by city, state and grand total, with the grain given in ``level``."""
    locations = businesses.select(
        "business_id", null_if_empty("state").alias("state"), town().alias("city")
    )
    stats_with_location = _distinct_review_stats(reviews).join(
        locations, "business_id", "left"
    )
    market_stats = (
        stats_with_location.fillna(UNKNOWN, ["state", "city"])
        .rollup("state", "city")
        .agg(
            (grouping("state") + grouping("city")).alias("height"),
            count("business_id").alias("business_count"),
            *sum_review_stats(),
        )
    )
    return derive_kpis(market_stats.fillna(EVERYWHERE, ["state", "city"])).select(
        get(lit(["city", "state", "all"]), "height").alias("level"),
        "state",
        "city",
        "total_reviews",
        "business_count",
        mean_stars(),
        "pos_pct",
        "neg_pct",
    )


def monthly_sentiment_trend(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute KPIs per business for each month with reviews, with trailing and running averages."""
    monthly_stats = (
        distinct_reviews(reviews, "business_id", "date", "stars")
        .dropna(subset=["business_id", "date"])
        .groupBy("business_id", trunc("date", "month").alias("month"))
        .agg(*aggregate_review_stats())
    )
    window = Window.partitionBy("business_id").orderBy(
        year("month") * 12 + month("month")
    )

    def mean_since(start: int) -> Column:
        frame = window.rangeBetween(start, Window.currentRow)
        return try_divide(F.sum("star_sum").over(frame), F.sum("rated").over(frame))

    return monthly_stats.select(
        "business_id",
        "month",
        "total_reviews",
        "pos_cnt",
        "neg_cnt",
        mean_stars(),
        mean_since(1 - trailing_months).alias("trailing_avg_stars"),
        mean_since(Window.unboundedPreceding).alias("running_avg_stars"),
    )


def peer_benchmark(
    businesses: DataFrame, reviews: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Rank businesses with at least `min_reviews` ratings within their city and primary category.

    The window runs over a peer group's distinct averages, which are far fewer than its members.
    """
    peer_keys = ["state", "town", "primary_category"]
    listings = businesses.select(
        "business_id",
        null_if_empty("state").alias("state"),
        town(),
        null_if_empty(primary_category()).alias("primary_category"),
    ).dropna()
    eligible_stats = _distinct_review_stats(reviews).filter(col("rated") >= min_reviews)
    members = listings.join(
        eligible_stats.select("business_id", mean_stars()), "business_id"
    )

    window = Window.partitionBy(*peer_keys)
    preceding = window.orderBy(desc("avg_stars")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    peer_count = F.sum("count").over(window)
    rankings = (
        members.groupBy(*peer_keys, "avg_stars")
        .count()
        .select(
            *peer_keys,
            "avg_stars",
            peer_count.alias("peer_count"),
            (F.sum(col("avg_stars") * col("count")).over(window) / peer_count).alias(
                "peer_avg_stars"
            ),
            (zeroifnull(F.sum("count").over(preceding)) + 1)
            .cast("int")
            .alias("peer_rank"),
        )
    )
    return lookup_join(
        members, rankings, [*peer_keys, "avg_stars"], "business_id"
    ).select(
        "business_id",
        "primary_category",
        "avg_stars",
        "peer_count",
        "peer_avg_stars",
        "peer_rank",
    )
