"""Refresh derived tables incrementally from changes to their source tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from townvoice.sources.tables import Table


def _source_versions(sources: Sequence[Table]) -> str:
    return " ".join(str(source.version()) for source in sources)


def is_current(derived: Table, *sources: Table) -> bool:
    """Return whether `derived` reflects the current versions of its sources."""
    return all(
        source.version() for source in sources
    ) and derived.origin() == _source_versions(sources)


def follow(
    derived: Table,
    sources: Sequence[Table],
    rebuild: Callable[[], DataFrame],
    compute_updates: Callable[..., DataFrame],
) -> None:
    """Refresh `derived` from its sources, incrementally where possible.

    Passes each source's changes since the last refresh (`Table.changes_since`) to `compute_updates`
    and merges the result. If any are unavailable, overwrites the table with the output of `rebuild`.
    Source versions are committed atomically with the rows, so each change is applied exactly once,
    even after an interruption.
    """
    derived.recover()
    if is_current(derived, *sources):
        return
    current_versions = _source_versions(sources)
    applied_versions = (derived.origin() or "").split()
    changes = [
        source.changes_since(version)
        for source, version in zip(sources, applied_versions)
    ]
    if changes and all(df is not None for df in changes):
        derived.merge(compute_updates(*changes), current_versions)
    else:
        derived.replace(derived.arrange(rebuild()), current_versions)
