"""Data quality reports for queries that have no warehouse to store their findings in."""

import logging

from pyspark.sql import DataFrame

from spinledger.runtime.folders import OwnFolder
from spinledger.runtime.scratch import (
    WriteResult,
    get_checkpoint_root,
    write_with_metrics,
)

FINDINGS_SETTING = "spark.spinledger.findings.dir"

log = logging.getLogger(__name__)


def report_findings(name: str, findings_df: DataFrame) -> WriteResult:
    """Write findings as Parquet to a new directory that persists after the job, and log a warning with its path.

    The parent directory is set by ``FINDINGS_SETTING`` and defaults to ``findings`` under the checkpoint root.
    The new directory is deleted if there are no findings.
    """
    spark = findings_df.sparkSession
    parent = (
        spark.conf.get(FINDINGS_SETTING, None)
        or f"{get_checkpoint_root(spark)}/findings"
    )
    folder = OwnFolder(spark, parent, name)
    report = write_with_metrics(findings_df, folder.path)
    if report.count:
        log.warning("%s: %d findings, listed in %s", name, report.count, report.path)
    else:
        folder.remove()
    return report
