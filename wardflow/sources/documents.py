"""Write document collections for lookups, and serialise documents as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.doctypes import to_document_types
from wardflow.sources.store import Store

PATIENT_COLLECTION = "patients"
NOTE_COLLECTION = "noteevents"

# Keys each collection is laid out by, matching the lookups the questions make.
COLLECTION_KEYS = {PATIENT_COLLECTION: ("subject_id",), NOTE_COLLECTION: ("subject_id", "hadm_id")}


def write_documents(
    store: Store,
    collection: str,
    docs: DataFrame,
    cluster_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Replace ``collection`` in ``store`` with ``docs``, laid out for lookups by its keys.

    ``cluster_by`` overrides the collection's usual keys.
    """
    keys = COLLECTION_KEYS.get(collection, ()) if cluster_by is None else cluster_by
    return store.replace(collection, docs, cluster_by=keys, look_up_by=keys[1:])


def clear_documents(store: Store) -> DataFrame:
    """Drop both collections when present; running it again is not an error.

    Returns one row per collection with whether it is present afterwards.
    """
    with store.change() as change:
        for collection in (PATIENT_COLLECTION, NOTE_COLLECTION):
            change.drop(collection)
    rows = [(c, store.exists(c)) for c in (PATIENT_COLLECTION, NOTE_COLLECTION)]
    return store.spark.createDataFrame(rows, "collection string, present boolean")


def json_documents(docs: DataFrame) -> DataFrame:
    """One JSON text per document (``document``), every field written and null kept as null.

    The subject id is kept alongside for routing; values are first converted
    to document types.
    """
    converted = to_document_types(docs)
    return converted.select(
        F.col("subject_id"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in converted.columns]), {"ignoreNullFields": "false"}).alias(
            "document"
        ),
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the ``document`` column as JSON Lines text files, one document per line."""
    df.select("document").write.mode("errorifexists").text(path)
