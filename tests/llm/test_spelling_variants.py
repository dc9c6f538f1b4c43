"""Tests for spelling variant grouping against a brute-force reference, using synthetic words."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, sorted_tuples
from tests.support import make_df
from townvoice.llm import spelling_variants
from townvoice.llm.position_index import PositionIndex
from townvoice.llm.spelling_variants import group_spelling_variants, extract_words


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_variant_groups(
    counts: dict[str, int], neighbours: dict[str, list[str]], ratio: int = 10
) -> list:
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= ratio * counts[word]:
            parents[word] = best

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted_tuples(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def brute_force_variant_groups(counts: dict[str, int], ratio: int = 10) -> list:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    return reference_variant_groups(counts, neighbours, ratio)


@settings(deadline=None)
@given(st.lists(st.text("ab\0😀", max_size=5), min_size=2, max_size=200, unique=True))
def test_index_finds_exactly_the_pairs_at_edit_distance_one(words):
    pairs = PositionIndex(pa.array(words)).near_pairs()
    actual = {pair for lower, higher in pairs for pair in zip(lower, higher)}
    index_pairs = combinations(range(len(words)), 2)
    assert actual == {
        (i, j) for i, j in index_pairs if is_one_edit_apart(words[i], words[j])
    }


@pytest.mark.parametrize("shard_words", [4, 1024])
def test_groups_match_brute_force_for_any_shard_size(spark, no_shortcuts, shard_words):
    rng = random.Random(0)
    words = {"".join(rng.choices("aaé", k=rng.randint(1, 9))) for _ in range(900)}
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in sorted(words)}
    words_df = make_df(
        spark, "word string", [(word,) for word in [*Counter(counts).elements(), None]]
    )
    groups_df = group_spelling_variants(
        words_df, 1, 1, ratio=2, shard_words=shard_words
    )
    assert sorted_tuples(groups_df.collect()) == brute_force_variant_groups(
        counts, ratio=2
    )


def test_common_prefix_does_not_skew_buckets(spark):
    words = [("samestart" + "".join(suffix),) for suffix in product("abcdef", repeat=4)]
    bucketed_df = spelling_variants._bucket_words(
        make_df(spark, "word string", words), 50
    )
    assert bucketed_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 50


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 20_000
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinx": 20,
        "spelixx": 2,
        "spellink": 201,
    }
    counts |= {
        "tiedaaa": 30,
        "tiedaab": 30,
        "tiedaac": 3,
        "Élévator": 2,
        "élévator": 20,
    }
    counts |= {long_word: 2, long_word[1:]: 20}
    rows = [(n, f"{word}1 " * count) for n, (word, count) in enumerate(counts.items())]
    rows += [
        (None, None),
        (20, ""),
        (21, "onlyonce spelin spelin"),
        *[(22, "SPELLING×")] * 2,
    ]
    counts["spelling×"] = 2
    colliding_columns = dict.fromkeys(["word", "n", "form", "root"], lit(1))
    words_df = extract_words(documents(spark, rows).withColumns(colliding_columns))
    groups = group_spelling_variants(words_df.withColumn("n", lit(0))).collect()
    assert sorted_tuples(groups) == brute_force_variant_groups(counts)
    by_word = {row.word: (row.form, row.root) for row in groups}
    assert (
        by_word["spelixx"] == ("spelinx", "spelling")
        and by_word["tiedaac"][0] == "tiedaaa"
    )


def test_handles_empty_input(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []
