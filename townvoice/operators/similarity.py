"""Exact nearest-neighbour joins between a table of questions and a table of vectors.

Questions have a ``query_id`` and an ``embedding``. Vectors have their id in the first column, and
an ``embedding``. A score is the inner product of the two embeddings.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, min_by, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from townvoice.functions.contenders import PairMask
from townvoice.functions.matrices import split_into_blocks, inner_products, to_matrix
from townvoice.functions.shortlists import EXCLUDED, ScoreBlock, TopKAccumulator
from townvoice.operators.distribution import long_task_count
from townvoice.operators.ranking import top_n
from townvoice.operators.scans import scan_corpus, scan_corpus_tiled
from townvoice.schemas import DOUBLE, LONG

Scorer = Callable[[pa.Table, pa.RecordBatch], Iterator[ScoreBlock]]
PairGenerator = Callable[
    [pa.Table, pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
]

SCORE_FIELD = StructField("score", DOUBLE)

_OFF, _UNASKED = -1, -2


@dataclass(frozen=True)
class FilterConditions:
    """Predicates on shared columns that a vector row must satisfy to match a question.

    For `equal` and `at_least`, a null in the question disables the predicate, and a null in the
    row fails it.
    """

    equal: tuple[str, ...] = ()
    at_least: tuple[str, ...] = ()
    different: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The distinct columns referenced by the predicates."""
        return tuple(dict.fromkeys([*self.equal, *self.at_least, *self.different]))

    def mask(self, questions: pa.Table, batch: pa.RecordBatch) -> PairMask:
        """Return a function that maps question and row indices to a mask of matching pairs."""
        equal_codes = [
            _dictionary_encode(questions[name], batch[name]) for name in self.equal
        ]
        different_codes = [
            _dictionary_encode(questions[name], batch[name]) for name in self.different
        ]
        bounds = [
            (questions[name].to_numpy(), batch[name].to_numpy(zero_copy_only=False))
            for name in self.at_least
        ]

        def compute_mask(question_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
            matches = np.ones((len(question_idx), len(row_idx)), dtype=bool)
            for question_codes, row_codes in equal_codes:
                matches &= (question_codes[question_idx, None] == _OFF) | (
                    question_codes[question_idx, None] == row_codes[row_idx]
                )
            for question_codes, row_codes in different_codes:
                matches &= question_codes[question_idx, None] != row_codes[row_idx]
            for min_values, row_values in bounds:
                matches &= np.isnan(min_values[question_idx, None]) | (
                    row_values[row_idx] >= min_values[question_idx, None]
                )
            return matches

        return compute_mask


def _dictionary_encode(
    question_values: pa.ChunkedArray, row_values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    dictionary = pc.unique(question_values).drop_null()
    return (
        pc.index_in(question_values, dictionary).fill_null(_OFF).to_numpy(),
        pc.index_in(row_values, dictionary).fill_null(_UNASKED).to_numpy(),
    )


def whole_batch(
    questions: pa.Table, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair all questions with all rows, in blocks of questions to keep the matrices small."""
    row_idx = np.arange(batch.num_rows)
    return (
        (question_idx, row_idx)
        for question_idx in split_into_blocks(np.arange(questions.num_rows))
    )


@dataclass(frozen=True)
class InnerProductScorer:
    """Default `Scorer`: inner products, rounded to `decimals`, of pairs that meet `conditions`."""

    decimals: int | None = None
    conditions: FilterConditions | None = None
    pairing: PairGenerator = whole_batch

    def __call__(
        self, questions: pa.Table, batch: pa.RecordBatch
    ) -> Iterator[ScoreBlock]:
        left = to_matrix(questions["embedding"])
        right = to_matrix(batch["embedding"])
        compute_mask = self.conditions and self.conditions.mask(questions, batch)
        for question_idx, row_idx in self.pairing(questions, batch):
            right_block = right if len(row_idx) == len(right) else right[row_idx]
            scores = inner_products(left[question_idx], right_block, self.decimals)
            if compute_mask:
                scores[~compute_mask(question_idx, row_idx)] = EXCLUDED
            yield ScoreBlock(question_idx, row_idx, scores)


def get_nullable_fields(df: DataFrame, *names: str) -> list[StructField]:
    """Return the named pass-through columns as nullable fields for a kernel's output schema."""
    return [StructField(name, df.schema[name].dataType) for name in names]


def with_depth(questions: DataFrame, n: int) -> DataFrame:
    """Cap each question's ``depth`` at `n`, defaulting to `n` if it is missing."""
    depth = least("depth", lit(n)) if "depth" in questions.columns else lit(n)
    return questions.withColumn("depth", depth.cast(LONG))


def knn_join(
    questions: DataFrame,
    vectors: DataFrame,
    n: int,
    *,
    scorer: Scorer | None = None,
    within: Sequence[str] = (),
    part: str | None = None,
    carry: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Return the exact top `n` ids per question as ``query_id``, ``rank``, the id and ``score``.

    Ties go to the smaller id, and duplicate vectors count once. In `questions`, an optional
    ``depth`` column lowers `n` per question, and an optional ``floor`` column sets a minimum score.
    `within` lists equi-join keys that a question and a vector must match on. `part` names a column
    that distinguishes multiple vectors of one id, of which only the highest-scoring is kept. That
    column and the vectors' `carry` columns are also returned. See `scan_corpus_tiled` for
    `block_rows`.

    Each task computes a local top `n` per question, so only those results are shuffled.
    """
    score_blocks = scorer or InnerProductScorer()
    id_column = vectors.columns[0]
    key_columns = [id_column, part] if part else [id_column]
    output_columns = [*key_columns, *carry]
    questions = with_depth(questions, n)

    def compute_local_top_k(
        question_block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        min_scores = (
            question_block["floor"].to_numpy()
            if "floor" in question_block.column_names
            else np.nan
        )
        accumulator = TopKAccumulator(
            question_block["depth"].to_numpy(), key_columns, min_scores
        )
        for batch in batches:
            accumulator.offer(
                pa.table(batch.select(output_columns)),
                score_blocks(question_block, batch),
            )
        top_rows = accumulator.result()
        if top_rows is not None:
            matched_questions = question_block.select(["query_id", "depth"]).take(
                top_rows["question"]
            )
            yield pa.table(
                [*matched_questions.columns, *top_rows.columns[:-1]], names=schema.names
            )

    schema = StructType(
        [
            *get_nullable_fields(questions, "query_id", "depth"),
            *get_nullable_fields(vectors, *output_columns),
            SCORE_FIELD,
        ]
    )
    if within:
        candidates = scan_corpus_tiled(
            questions, vectors, compute_local_top_k, schema, within, block_rows
        )
    else:
        candidates = scan_corpus(questions, vectors, compute_local_top_k, schema)
    if part:
        candidates = top_n(
            candidates, ["query_id", id_column], [desc("score"), part], 1
        )

    sort_order = [desc("score"), id_column]
    num_tasks = long_task_count(vectors)
    ranked = top_n(
        candidates,
        ["query_id"],
        sort_order,
        n,
        ties_share_rank=True,
        cut_by_tasks=num_tasks,
    )
    return (
        ranked.filter("rank <= depth")
        .select("query_id", "rank", *output_columns, "score")
        .distinct()
    )


def neighbor_join(
    questions: DataFrame,
    vectors: DataFrame,
    n: int,
    within: Sequence[str],
    pairing: PairGenerator = whole_batch,
    block_rows: int | None = None,
) -> DataFrame:
    """Run `knn_join` as a self-join, excluding each row from its own neighbours.

    Both sides have the id in their first column. The result has that id, ``rank``, ``neighbor_id``
    and ``score``.
    """
    id_column = vectors.columns[0]
    scorer = InnerProductScorer(
        conditions=FilterConditions(different=(id_column,)), pairing=pairing
    )
    keyed_questions = questions.withColumn("query_id", col(id_column))
    return knn_join(
        keyed_questions, vectors, n, scorer=scorer, within=within, block_rows=block_rows
    ).select(
        col("query_id").alias(id_column),
        "rank",
        col(id_column).alias("neighbor_id"),
        "score",
    )


def threshold_join(
    questions: DataFrame, vectors: DataFrame, conditions: FilterConditions | None = None
) -> DataFrame:
    """Return the columns and ``score`` of vectors that score at least a question's ``min_score``."""
    score_blocks = InnerProductScorer(conditions=conditions)
    output_columns = [name for name in vectors.columns if name != "embedding"]
    schema = StructType(
        [
            *get_nullable_fields(questions, "query_id"),
            *get_nullable_fields(vectors, *output_columns),
            SCORE_FIELD,
        ]
    )

    def filter_by_min_score(
        question_block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        min_scores = question_block["min_score"].to_numpy()
        for batch in batches:
            for block in score_blocks(question_block, batch):
                i, j = np.nonzero(block.scores >= min_scores[block.questions, None])
                query_ids = question_block["query_id"].take(block.questions[i])
                matched_rows = batch.select(output_columns).take(block.rows[j])
                yield pa.table(
                    [query_ids, *matched_rows.columns, block.scores[i, j]],
                    names=schema.names,
                )

    return scan_corpus(questions, vectors, filter_by_min_score, schema)


def find_nearest_question(
    questions: DataFrame, vectors: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Return the nearest ``query_id`` and its ``score`` per vector id; ties go to the lowest id."""
    score_blocks = scorer or InnerProductScorer()
    id_column = vectors.columns[0]
    schema = StructType(
        [
            *get_nullable_fields(vectors, id_column),
            *get_nullable_fields(questions, "query_id"),
            SCORE_FIELD,
        ]
    )

    def find_local_nearest(
        question_block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        sorted_questions = question_block.sort_by("query_id")
        for batch in batches:
            best_scores = np.full(batch.num_rows, EXCLUDED)
            best_question_idx = np.zeros(batch.num_rows, np.int64)
            for question_idx, row_idx, scores in score_blocks(sorted_questions, batch):
                improved = scores.max(axis=0) > best_scores[row_idx]
                best_scores[row_idx[improved]] = scores.max(axis=0)[improved]
                best_question_idx[row_idx[improved]] = question_idx[
                    scores.argmax(axis=0)[improved]
                ]
            columns = [
                batch[id_column],
                sorted_questions["query_id"].take(best_question_idx),
                best_scores,
            ]
            yield pa.table(columns, names=schema.names).filter(best_scores > EXCLUDED)

    sort_key = struct(-col("score"), "query_id")
    return (
        scan_corpus(questions, vectors, find_local_nearest, schema)
        .groupBy(id_column)
        .agg(
            min_by("query_id", sort_key).alias("query_id"),
            F.max("score").alias("score"),
        )
    )


def score_vectors(questions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return a ``scores`` array of (``query_id``, ``score``) per vector id and question block.

    With few questions, these rows are much smaller than the vectors and cheaper to join.
    """
    id_column = vectors.columns[0]
    entry_type = StructType([*get_nullable_fields(questions, "query_id"), SCORE_FIELD])
    schema = StructType(
        [
            *get_nullable_fields(vectors, id_column),
            StructField("scores", ArrayType(entry_type)),
        ]
    )

    def score_all_pairs(
        question_block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        for batch in batches:
            for question_idx, row_idx, scores in InnerProductScorer()(
                question_block, batch
            ):
                query_ids = (
                    question_block["query_id"]
                    .take(np.tile(question_idx, len(row_idx)))
                    .combine_chunks()
                )
                entries = pa.StructArray.from_arrays(
                    [query_ids, scores.T.ravel()], entry_type.names
                )
                score_lists = pa.FixedSizeListArray.from_arrays(
                    entries, len(question_idx)
                )
                yield pa.table([batch[id_column], score_lists], names=schema.names)

    return scan_corpus(questions, vectors, score_all_pairs, schema)
