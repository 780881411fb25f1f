"""Incremental refresh of attendant-day measures, recomputing only the days that changed.

The source tables have no change tracking: links have no ingestion timestamp and flags are updated
in place. Changes are therefore detected with two checksums, neither of which needs to join lines
to receipts:

* one per *station day*, over its till sessions and their receipts;
* one per *bundle*, meaning an attendant's netted lines for one date on the pump's clock. The shared
  login is used at all stations at once, so it gets one bundle per receipt.

Measures are stored per day and bundle, so a changed bundle can be traced both to the days it
previously contributed to and to those it contributes to now.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, to_date, when, xxhash64

from forecourt.functions.checksums import checksum, row_hash
from forecourt.functions.clock import truncate_to_month
from forecourt.operators.joins import filter_by_referenced_keys
from forecourt.sales.days import DAY_KEYS
from forecourt.sales.lines import month_lines
from forecourt.sources.tables import SalesTables
from forecourt.storage.scratch import materialize, materialize_observed, workspace
from forecourt.storage.versions import Draft, Version, VersionedTables

_STATION_DAY = ["company_id", "business_date"]


def refresh_days(
    store: VersionedTables,
    tables: SalesTables,
    lines: DataFrame,
    measures: Sequence[Column],
    measures_id: str,
) -> Version:
    """Incrementally refresh the store's ``days`` table so that it matches a full recompute.

    ``lines`` are raw sale lines with only the columns needed to filter them and compute the
    ``measures``. ``measures_id`` identifies the measure definitions; changing it triggers a full
    refresh. The ``recomputed`` table lists the station days recomputed in this version. No version
    is added if nothing changed.
    """
    shared_login_sale_id = when(
        col("attendant_id") == tables.codes.shared_login_id, col("sale_id")
    )
    bundle_key = xxhash64("attendant_id", to_date("sold_at"), shared_login_sale_id)
    lines = lines.dropna(subset=["attendant_id", "sold_at", "sale_id"]).withColumn(
        "bundle", bundle_key
    )

    def compute_measures(
        source_tables: SalesTables, source_lines: DataFrame
    ) -> DataFrame:
        days = month_lines(source_tables, source_lines).groupBy(
            *DAY_KEYS, "month_start", "bundle"
        )
        return days.agg(*measures)

    with store.next_version() as draft, workspace(lines.sparkSession):
        bundles = lines.groupBy("bundle").agg(
            checksum(row_hash(lines)).alias("checksum")
        )
        stations = _compute_station_checksums(tables)
        if draft.notes.get("terms") != measures_id:
            draft.notes["terms"] = measures_id
            draft.write("days", compute_measures(tables, lines), ["month_start"])
            draft.write("bundles", bundles)
            draft.write(
                "recomputed", draft.write("stations", stations).select(_STATION_DAY)
            )
            return draft

        bundles, stations = materialize(bundles), materialize(stations)
        changed_days, metrics = materialize_observed(
            _find_changed_days(draft, tables, lines, bundles, stations),
            months=collect_set(truncate_to_month("business_date").cast("string")),
        )
        if months := list(metrics["months"]):
            sessions = tables.till_sessions.join(
                changed_days, _STATION_DAY, "left_semi"
            )
            receipts = materialize(
                filter_by_referenced_keys(tables.receipts, "session_id", sessions)
            )
            filtered_tables = tables.replace(till_sessions=sessions, receipts=receipts)
            recomputed = compute_measures(
                filtered_tables, filter_by_referenced_keys(lines, "sale_id", receipts)
            )
            unchanged = draft.read("days").join(changed_days, _STATION_DAY, "left_anti")
            draft.write(
                "days", recomputed.unionByName(unchanged), ["month_start"], only=months
            )
            draft.write("bundles", bundles)
            draft.write("stations", stations)
            draft.write("recomputed", changed_days)
    return draft


def _compute_station_checksums(tables: SalesTables) -> DataFrame:
    receipts_checksum = checksum(row_hash(tables.receipts)).alias("checksum")
    sessions = tables.till_sessions.dropna(subset=_STATION_DAY)
    by_session = (
        tables.receipts.groupBy("session_id")
        .agg(receipts_checksum)
        .join(sessions, "session_id")
    )
    return by_session.groupBy(_STATION_DAY).agg(checksum("checksum").alias("checksum"))


def _find_changed_days(
    draft: Draft,
    tables: SalesTables,
    lines: DataFrame,
    bundles: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return station days whose own checksum, or that of a current or former bundle, changed."""
    changed_bundles = materialize(
        _find_changed_keys(draft.read("bundles"), bundles, ["bundle"])
    )
    previous_days = draft.read("days").join(changed_bundles, "bundle", "left_semi")
    receipts = filter_by_referenced_keys(
        tables.receipts, "sale_id", lines.join(changed_bundles, "bundle", "left_semi")
    )
    current_sessions = filter_by_referenced_keys(
        tables.till_sessions, "session_id", receipts
    )
    changed_station_days = _find_changed_keys(
        draft.read("stations"), stations, _STATION_DAY
    )
    affected_days = previous_days.select(_STATION_DAY).union(
        current_sessions.select(_STATION_DAY)
    )
    return changed_station_days.union(affected_days).dropna().distinct()


def _find_changed_keys(
    previous: DataFrame, current: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys that were inserted, deleted or updated, by comparing checksums."""
    joined = previous.withColumnRenamed("checksum", "earlier").join(
        current, keys, "full"
    )
    return joined.where("NOT checksum <=> earlier").select(keys)
