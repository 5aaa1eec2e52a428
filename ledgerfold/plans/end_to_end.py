"""Resumable end-to-end pipeline, from file ingestion to feature serving."""

import hashlib
import logging
from datetime import date

from pyspark.sql import SparkSession

from ledgerfold.folders import Journal
from ledgerfold.ingest.files import ingest_files
from ledgerfold.metrics.build import build_tables
from ledgerfold.sources.delimited import Delivery
from ledgerfold.store.feature_store import FeatureStore

log = logging.getLogger(__name__)


def serve_from_files(
    spark: SparkSession, folder: str, database: str, as_of: date
) -> FeatureStore:
    """Ingest the files, build the metric tables, validate the feature views, and publish the serving rows.

    Progress is checkpointed in the database folder after each stage, so a restart resumes at the next stage.
    The pipeline reruns from the start if the files, the as-of date or the database's tables have changed.
    """
    files = Delivery(spark, folder).files()
    store = FeatureStore(spark, database)
    stages = {
        "load": lambda: ingest_files(spark, folder, database, newest_only=True),
        "build": lambda: build_tables(spark, database, as_of),
        "apply": store.apply,
        "publish": lambda: store.publish(as_of, as_of),
    }

    def compute_fingerprint() -> str:
        return hashlib.sha256(
            repr((files, as_of, store.database.table_folders())).encode()
        ).hexdigest()

    journal = Journal(spark, f"{store.database.location}/runs")
    checkpoint = journal.latest()
    pending_stages = (
        checkpoint["remaining"]
        if checkpoint.get("fingerprint") == compute_fingerprint()
        else []
    )
    pending_stages = pending_stages or list(stages)
    for position, stage in enumerate(pending_stages, 1):
        log.info("Running stage %s", stage)
        stages[stage]()
        journal.append(
            {
                "fingerprint": compute_fingerprint(),
                "remaining": pending_stages[position:],
            },
            after=journal.latest(),
        )
    return store
