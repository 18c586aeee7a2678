"""Import of the application's document collections into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cinefm.sources.documents import write_documents
from cinefm.sources.state_store import StateStore
from cinefm.sources.tables import FEATURE_ARRAYS, MOVIES, RATINGS, REC_LISTS, USERS

#: Each collection's schema as a table. Documents call ids ``movieId`` and ``userId``; feature lists become arrays.
COLLECTIONS = {
    "movies": T.StructType([T.StructField(f.name, FEATURE_ARRAYS.get(f.name, f.dataType)) for f in MOVIES.fields]),
    "users": USERS,
    "ratings": RATINGS,
    "rec_lists": REC_LISTS,
}
NAMES = {"movie_id": "movieId", "user_id": "userId"}


def import_dump(spark: SparkSession, dump_dir: str, root: str) -> StateStore:
    """Import ``<dump_dir>/<collection>`` for all collections and commit them as one version of the store under ``root``.

    A bad line in any of them stops the import before the commit, so readers of
    the store see all tables or none.
    """
    store = StateStore(spark, root, COLLECTIONS)
    folders = {name: write_documents(spark, os.path.join(dump_dir, name), schema, root, NAMES) for name, schema in COLLECTIONS.items()}
    store.commit("import", add=folders)
    return store
