"""Cut long lineages at pipeline boundaries.

A reliable checkpoint writes the rows to the session's shared checkpoint
folder (``spark.checkpoint.dir``) and replaces the plan by a scan of them,
so later steps neither recompute nor re-plan the whole upstream job, and a
lost executor does not force recomputation from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leakguard.sources.storage import work_location


def cut_lineage(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # Resolves the shared folder (or a local-mode scratch folder) and registers it.
        sc.setCheckpointDir(work_location(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
