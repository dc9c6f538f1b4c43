"""Building, refreshing, verifying and opening the vector stores."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    first,
    ifnull,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from townvoice.functions.vectors import STORED_VECTOR_SCHEMA
from townvoice.jobs.business_index import read_business_index, update_business_index
from townvoice.jobs.gold import report_rows
from townvoice.models.encoders import Encoder
from townvoice.operators.audit import vector_audit
from townvoice.operators.changes import CHANGE_VERSION_COLUMNS
from townvoice.operators.corpora import Corpora, Corpus
from townvoice.operators.distribution import broadcast_if_small, estimated_bytes
from townvoice.operators.embedding import (
    build_vector_table,
    embed_documents,
    require_encoder,
    vector_metadata,
    with_arrays,
    with_stored_forms,
)
from townvoice.schemas import CORPORA
from townvoice.sources.layouts import Keys, deduplicate_by_key
from townvoice.sources.stores import get_gold_table, get_vector_store
from townvoice.sources.tables import (
    DELETED_COLUMN,
    FILE_COLUMN,
    Table,
    compute_fingerprint,
    union_with_tombstones,
)
from townvoice.sources.workspace import materialize

# Builds can resume after each part. Part boundaries depend only on the input, not the cluster.
BUILD_PARTS = 64
MIN_PART_BYTES = 256 << 20


class StoreError(RuntimeError):
    """Raised when a vector store does not match its source documents."""


def _deleted_ids(gold: Table) -> DataFrame:
    return gold.read(with_deleted=True).filter(DELETED_COLUMN).select("document_id")


def build_vector_store(
    gold: Table,
    store: Table,
    encoder: Encoder,
    max_records: int = 0,
    part_bytes: int | None = None,
) -> int:
    """Encode a gold table into `store`, and report the number of vectors stored.

    The gold files are encoded `part_bytes` at a time. After a stop, the same call goes on with the
    first unfinished part, on any number of cores, and until the last is done searches see the
    previous store. A `max_records` above 0 encodes only the documents with the smallest ids, for a
    trial. The store also learns which documents were deleted, so that no stream adds them again.
    """
    source_version = None if max_records else gold.version()
    part_bytes = part_bytes or max(
        MIN_PART_BYTES, estimated_bytes(gold.read()) // BUILD_PARTS
    )
    parts, content = gold.read_in_parts(part_bytes)
    if max_records:
        parts = [reduce(DataFrame.union, parts)]
    encoded = [build_vector_table(part, encoder, max_records) for part in parts]
    if not (deleted_ids := _deleted_ids(gold)).isEmpty():
        encoded.append(union_with_tombstones(encoded[0].limit(0), deleted_ids))
    store.replace_in_parts(
        encoded,
        compute_fingerprint(content, source_version, encoder.name, max_records),
        source_version,
    )
    return report_rows(store)


def build_vector_stores(
    spark: SparkSession,
    gold_dir: str,
    store_dir: str,
    encoder: Encoder,
    max_records: int = 0,
) -> dict[str, dict[str, int]]:
    """Build each corpus's vector store and return its ``found`` and ``encoded`` document counts."""
    report = {}
    for corpus in CORPORA:
        gold = get_gold_table(spark, gold_dir, corpus)
        store = get_vector_store(spark, store_dir, corpus)
        encoded_count = build_vector_store(gold, store, encoder, max_records)
        update_business_index(store)
        report[corpus] = {"found": report_rows(gold), "encoded": encoded_count}
    return report


def verify_vector_store(gold: Table, store: Table, encoder: Encoder) -> None:
    """Raise `StoreError` unless each gold row has one vector of the expected dimension and norm."""
    documents = gold.read()
    audit = vector_audit(with_arrays(store.read()), documents).first()
    checks = {
        "the number of vectors": audit.vector_count == documents.count(),
        "the documents that have one": audit.matched_count == audit.document_count,
        "the dimension": {audit.min_dim, audit.max_dim} <= {encoder.dimension, None},
        # Text with no words encodes to a zero vector, which is exempt from the unit-norm check.
        "the vector lengths": audit.off_unit_count == audit.zero_count,
    }
    if not all(checks.values()):
        failed_checks = " and ".join(
            name for name, passed in checks.items() if not passed
        )
        raise StoreError(f"{store.path} is wrong in {failed_checks}: {audit.asDict()}")


def _plan_refresh(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``action`` for each changed document, shuffling digests instead of full rows.

    Differences in the load timestamp or change version columns are ignored.
    """
    metadata_columns = documents.drop(
        "document_text", "last_updated", *CHANGE_VERSION_COLUMNS
    ).columns

    def compute_digests(df: DataFrame, side: str) -> DataFrame:
        common_columns = [name for name in metadata_columns if name in df.columns]
        digest = struct(
            md5(ifnull("document_text", lit(""))).alias("text"),
            md5(to_json(struct(*common_columns))).alias("metadata"),
        )
        return df.groupBy("document_id").agg(first(digest).alias(side))

    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old.text") != col("new.text"), "update")
        .when(col("old.metadata") != col("new.metadata"), "relabel")
    )
    joined = compute_digests(stored, "old").join(
        compute_digests(documents, "new"), "document_id", "full"
    )
    return joined.select("document_id", action.alias("action")).dropna()


def refresh_vector_store(gold: Table, store: Table, encoder: Encoder) -> DataFrame:
    """Sync a store with its gold table and return the merged rows with their ``action``.

    The gold table logs the keys of merges and appends, and the store records the last version it
    processed. Only changed documents are read and compared, even across runs or after an
    interruption. A full comparison runs only after a gold table overwrite or a trial build.

    Only an ``insert`` or a text ``update`` is encoded. A ``relabel`` updates the metadata and reuses
    the vector, and a ``delete`` removes it. If nothing has changed, no rows are written.
    """
    version = gold.version()
    changes = gold.changes_since(store.origin())
    documents = vector_metadata(gold.read())
    stored = store.read()
    deleted_ids = _deleted_ids(gold)
    require_encoder(stored, encoder)
    if changes is not None:
        changed_keys = Keys.of(changes.select("document_id"))
        documents, stored, deleted_ids = map(
            changed_keys.select, (documents, stored, deleted_ids)
        )
    plan = materialize(_plan_refresh(documents, stored))
    num_changes = plan.count()

    def filter_by_action(df: DataFrame, *actions: str) -> DataFrame:
        ids = broadcast_if_small(plan.filter(col("action").isin(*actions)), num_changes)
        return df.join(ids, "document_id").dropDuplicates(["document_id"])

    encoded = embed_documents(filter_by_action(documents, "insert", "update"), encoder)
    reused_vectors = filter_by_action(stored, "relabel").select(
        "document_id", *STORED_VECTOR_SCHEMA.names
    )
    relabelled = filter_by_action(documents, "relabel").join(
        reused_vectors, "document_id"
    )
    deletes = plan.filter(col("action") == "delete")
    merge_df = materialize(
        union_with_tombstones(encoded.unionByName(relabelled), deletes)
    )
    # Tombstone documents deleted before reaching the store, so streaming jobs cannot insert them.
    missing_tombstones = store.unknown(deleted_ids).withColumn(
        DELETED_COLUMN, lit(True)
    )
    store.merge(
        merge_df.drop("action").unionByName(
            missing_tombstones, allowMissingColumns=True
        ),
        version,
    )
    update_business_index(store)
    return merge_df


def refresh_vector_stores(
    spark: SparkSession, gold_dir: str, store_dir: str, encoder: Encoder
) -> DataFrame:
    """Refresh each corpus's vector store and return the ``action`` taken per ``document_id``."""

    def refresh_corpus(corpus: str) -> DataFrame:
        gold = get_gold_table(spark, gold_dir, corpus)
        store = get_vector_store(spark, store_dir, corpus)
        return refresh_vector_store(gold, store, encoder).select(
            "document_id", "action"
        )

    return reduce(DataFrame.union, map(refresh_corpus, CORPORA))


def open_stores(
    spark: SparkSession, store_dir: str, encoder: Encoder | None = None
) -> Corpora:
    """Open the corpora in `store_dir` for search, using `encoder` to embed questions.

    Corpora that have not been built are skipped. A corpus that is unreadable or was built with a
    different encoder raises an error. Without `encoder`, requests must include their embeddings.
    """

    def open_corpus(corpus: str) -> Corpus | None:
        store = get_vector_store(spark, store_dir, corpus)
        if not store.exists():
            return None
        df = store.read(with_file=True)
        if encoder:
            require_encoder(df, encoder)
        return Corpus.from_store(corpus, df, read_business_index(store))

    return Corpora(*map(open_corpus, CORPORA), encoder)


def open_indexed_gold(
    gold_dir: str, business_vectors: DataFrame, review_vectors: DataFrame
) -> Corpora:
    """Open the current gold documents for search using externally computed vectors.

    The vectors have ``document_id`` and ``embedding`` columns and may be older than the documents.
    Deleted documents and documents without a vector are excluded from search results.
    """

    def open_corpus(corpus: str, vectors: DataFrame) -> Corpus:
        documents = get_gold_table(vectors.sparkSession, gold_dir, corpus).read(
            with_file=True
        )
        return Corpus(corpus, documents, vectors)

    return Corpora(*map(open_corpus, CORPORA, (business_vectors, review_vectors)))


def import_vectors(corpus: Corpus, store: Table) -> None:
    """Overwrite `store` with a corpus's externally computed vectors, joined to their documents.

    Orphan vectors are retained, so the store ranks exactly like the original index. Vectors are
    shuffled once, into the range partitions that become the store's files, where they are joined to
    their documents and quantized. Deduplication shuffles only the documents that have duplicates.
    """
    deduplicated = deduplicate_by_key(
        corpus.rows.dropna(subset="document_id"), "document_id"
    )
    documents = vector_metadata(replace(corpus, rows=deduplicated).documents()).drop(
        FILE_COLUMN
    )
    sides = {"document": documents, "vector": corpus.vectors}
    document_structs, vector_structs = (
        df.select("document_id", struct(*df.drop("document_id").columns).alias(side))
        for side, df in sides.items()
    )
    partitioned = store.arrange(
        document_structs.unionByName(vector_structs, allowMissingColumns=True),
        split_ties=False,
    )
    document = first("document", ignorenulls=True).over(
        Window.partitionBy("document_id")
    )
    joined = partitioned.withColumn("document", document).filter(isnotnull("vector"))
    store.replace(
        with_stored_forms(joined.select("document_id", "document.*", "vector.*"))
    )
    update_business_index(store)
