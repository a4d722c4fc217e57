"""Publish a job's database changes as a single new snapshot."""

from collections.abc import Callable, Mapping

from wardlake.sources.store import Store, TableFiles
from wardlake.sources.tables import Tables


def output_store(db: Tables, output_path: str | None) -> Store:
    """Open the store for publishing clinic tables. It must be separate from the input, which is never modified."""
    store = Store(db.spark, output_path)
    if store.folder.uri in db.locations():
        raise ValueError(
            f"{output_path} is part of the input; changes need an output folder of their own"
        )
    return store


def publish_changes(
    db: Tables,
    output_path: str | None,
    input_fingerprint: str,
    build: Callable[[Store], Mapping[str, TableFiles]],
) -> Store:
    """Publish the tables written by ``build`` as one snapshot on top of the current state of ``db``.

    Rows under ``added.<table>`` are appended to that table. Tables in ``db`` that cannot be pinned, such
    as DataFrames, are also written. A completed run with the same ``input_fingerprint`` and ``db`` state
    is reused. Otherwise, nothing is carried over from earlier snapshots.
    """
    store = output_store(db, output_path)
    base = db.pin()
    if (store.base, store.progress) != (base, {"changes": input_fingerprint}):
        changed_tables = build(store)
        unpinned_tables = store.write_all(
            {name: db[name] for name in db.unpinned() if name not in changed_tables}
        )
        store.base, store.files, store.progress = base, {}, {}
        store.publish(
            {**unpinned_tables, **changed_tables}, {"changes": input_fingerprint}
        )
    return store
