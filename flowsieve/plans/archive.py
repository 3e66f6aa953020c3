"""Move expired flows from the live table to a compacted archive.

The archive is written and verified before the live table is modified, and each of the two updates
is atomic. An interrupted run can therefore be completed by rerunning it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import VerificationError
from flowsieve.functions.times import time_literal
from flowsieve.plans.reporting import Report, file_report
from flowsieve.runtime import broadcast_if_small
from flowsieve.sources.tables import ARCHIVED_FLOWS, INGESTED_TRAFFIC
from flowsieve.sources.warehouse import Warehouse


def archive_flows(live: Warehouse, archive: Warehouse, cutoff_date: date) -> Report:
    """Move ingested flows that started before `cutoff_date` to the archive.

    The archive may be a separate warehouse. Archive partitions that receive flows are compacted
    into a few large files. Flows are upserted by `row_id`, even if the previous version has a
    different date; the lookup skips row groups outside the ID range. All other partitions of both
    tables are left unchanged.
    """
    live.recover(INGESTED_TRAFFIC)
    cutoff_hour = (cutoff_date - date(1970, 1, 1)).days * 24
    live_periods = [
        period for period in live.periods(INGESTED_TRAFFIC) if period < cutoff_hour
    ]
    live_flows = live.read(INGESTED_TRAFFIC, live_periods)
    is_expired = F.col("flow_time") < time_literal(cutoff_date.isoformat())
    expired = live_flows.where(is_expired)
    expired_count, min_id, max_id = expired.selectExpr(
        "count(1)", "min(row_id)", "max(row_id)"
    ).first()
    if expired_count:
        expired_ids = broadcast_if_small(expired.select("row_id"), expired_count)
        candidates = archive.current(ARCHIVED_FLOWS).where(
            F.col("row_id").between(min_id, max_id)
        )
        superseded = candidates.join(expired_ids, "row_id", "left_semi")
        partitions = archive.partitions_of(ARCHIVED_FLOWS, expired, superseded)
        unchanged = archive.current(ARCHIVED_FLOWS, partitions).join(
            expired_ids, "row_id", "left_anti"
        )
        upserts = expired.withColumn("archived_for", F.lit(cutoff_date))
        archive.rewrite(ARCHIVED_FLOWS, partitions, unchanged.unionByName(upserts))
        _require_archived(expired, archive.read(ARCHIVED_FLOWS, partitions))
        live.rewrite(INGESTED_TRAFFIC, live_periods, live_flows.where(~is_expired))
    retained_count = live.read(INGESTED_TRAFFIC).count()
    return file_report(
        live, "archive", {"rows_moved": expired_count, "rows_kept": retained_count}
    )


def _require_archived(expired: DataFrame, archived: DataFrame) -> None:
    """Verify that all expired flows are archived, comparing IDs and hashes to minimise shuffle."""
    digest_columns = ("row_id", F.xxhash64(*expired.columns).alias("digest"))
    missing = expired.select(*digest_columns).join(
        archived.select(*digest_columns), ["row_id", "digest"], "anti"
    )
    if not missing.isEmpty():
        raise VerificationError(
            "the archive lacks expired flows; the live table is unchanged"
        )
