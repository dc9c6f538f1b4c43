"""Detect credentials and distinguish leaks from examples by how many owners share them.

A key-like string may be a documentation sample that many unrelated owners have copied. One that
appears only in a single owner's repositories is far more likely to be live.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from townvoice.llm.words import map_texts
from townvoice.operators.distribution import lookup_join, spread
from townvoice.sources.workspace import materialize

LIVE = "live"
EXAMPLE = "example"
SHARED = "shared"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A regex that finds candidate secrets. The pattern must be valid in both `re` and RE2.

    The candidate is the last capture group, or the whole match if there are no groups. Matches are
    found left to right without overlap, then candidates shorter than `min_length` are dropped. A
    `speculative` pattern is prone to false positives: its candidates must mix letters and digits,
    must not be paths, and are reported only when classified as live.
    """

    kind: str
    pattern: str
    min_length: int = 1
    speculative: bool = False


# Password and token assignments, cloud access key ids, long hex strings, and generic long tokens.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector("opaque", r"[A-Za-z0-9+/_-]{20,}", speculative=True),
)


@dataclass(frozen=True)
class OwnershipRule:
    """Owner and repository count thresholds: minimums for examples, maximums for live secrets.

    Set `live_repositories` when one owner represents many people, such as an entire web source. A
    value found in more repositories than that is not live, regardless of who owns them.
    """

    example_owners: int = 3
    example_repositories: int = 20
    live_owners: int = 1
    live_repositories: float = math.inf


# Substrings that commonly appear in placeholder credentials.
_PLACEHOLDER_WORDS = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxx", re.I
)
_MIN_BITS_PER_CHARACTER = 2.5
_CANDIDATE = pa.struct(
    {
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "digest": pa.binary(),
        "random": pa.bool_(),
        "match_start": pa.int64(),
    }
)
_CANDIDATES = from_arrow_type(pa.list_(_CANDIDATE)).simpleString()


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_WORDS.search(value)


def _mixes_letters_and_digits(value: str) -> bool:
    return len(re.findall("[A-Za-z][0-9]|[0-9][A-Za-z]", value)) >= 3


def _is_path(match: re.Match) -> bool:
    """Return whether the match starts with a slash, or contains one and follows a dot as in a URL."""
    follows_dot = match.string.endswith(".", 0, match.start())
    return "/" in match[0] and (match[0].startswith("/") or follows_dot)


def _find_candidates(texts: pa.Array, detectors: tuple[Detector, ...]) -> pa.Array:
    """Locate candidate secrets, prefiltering with RE2 so `re` scans only the few matching texts."""
    candidates = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(detectors):
        pattern = re.compile(detector.pattern, re.ASCII)
        has_match = pc.match_substring_regex(texts, detector.pattern).fill_null(False)
        for row in np.flatnonzero(has_match):
            seen_spans = {(start, end) for start, _, end, *_ in candidates[row]}
            for match in pattern.finditer(texts[row].as_py()):
                value, (start, end) = match[pattern.groups], match.span(pattern.groups)
                is_noise = detector.speculative and (
                    (start, end) in seen_spans
                    or _is_path(match)
                    or not _mixes_letters_and_digits(value)
                )
                if len(value) >= detector.min_length and not is_noise:
                    digest = hashlib.sha256(value.encode()).digest()
                    is_random = _looks_random(value)
                    candidates[row].append(
                        (start, detector_index, end, digest, is_random, match.start())
                    )
    return pa.array(candidates, pa.list_(_CANDIDATE))


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    rule: OwnershipRule = OwnershipRule(),
    detectors: tuple[Detector, ...] = DETECTORS,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and then detector.

    A finding has a ``start`` and an exclusive ``end`` in code points, a ``kind``, the counts of
    distinct ``owners`` and ``repositories`` that contain its value anywhere in `docs`, and a
    ``verdict``:

    - ``live``: looks random and belongs to one owner, by default in any number of repositories;
    - ``placeholder``: belongs to one owner but does not look random;
    - ``example``: widely copied;
    - ``shared``: belongs to a few owners.

    A finding spans the secret value. With `whole_matches` it starts at the beginning of the regex
    match, which for an assignment is the key name. Verdicts depend only on the value either way.

    `owner` and `repository` are column names. Null counts as one owner, and as one repository per
    owner. Null text has no findings, and duplicate rows do not affect the counts. Values leave
    their task only as SHA-256 digests, and skewed digests are split across tasks.
    """
    scanned = materialize(
        spread(docs).select(
            "doc_id",
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            map_texts(
                lambda texts: _find_candidates(texts, detectors), _CANDIDATES
            ).alias("candidates"),
            monotonically_increasing_id().alias("row"),
        )
    )
    candidates = scanned.select("row", "owner", "repository", inline("candidates"))
    if whole_matches:
        candidates = candidates.withColumn("start", col("match_start"))
    ownership_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    owners = col("owners")
    repositories = col("repositories")
    is_widespread = (owners >= rule.example_owners) | (
        repositories >= rule.example_repositories
    )
    within_live_limits = (owners <= rule.live_owners) & (
        repositories <= rule.live_repositories
    )
    verdict = (
        when(within_live_limits, when(col("random"), LIVE).otherwise(PLACEHOLDER))
        .when(is_widespread, EXAMPLE)
        .otherwise(SHARED)
    )
    kind = get(lit([detector.kind for detector in detectors]), "detector")
    is_trusted = get(
        lit([not detector.speculative for detector in detectors]), "detector"
    )
    finding = struct(
        "start",
        "end",
        kind.alias("kind"),
        owners,
        repositories,
        verdict.alias("verdict"),
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    findings = (
        lookup_join(candidates, ownership_counts, ["digest"], "row")
        .where(is_trusted | (verdict == LIVE))
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    joined = scanned.select("row", "doc_id").join(findings, "row", "left")
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))
