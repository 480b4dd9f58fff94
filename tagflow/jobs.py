"""Every job by name, and a command line to run one and write its result.

    python -m tagflow.jobs NAME TABLES_FOLDER OUTPUT_FOLDER [RUN_TIME] [READERS]

reads the tables from TABLES_FOLDER (one `<table>.parquet` per table), runs the job with its
default parameters and writes the result as Parquet to OUTPUT_FOLDER. The jobs whose names begin
with `run_` write every table they change to OUTPUT_FOLDER instead, each under its own name; they
take the time of the run, such as "2026-07-05 00:00:00", as a fourth argument. `run_read_log` takes
the readers whose reads it copies, with commas, as a fifth, and `run_read_sync` as its fourth.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagflow.plans import (
    audit, drain, gate_messages, picking, reader_reports, readers, receiving, refresh, stock,
    whereabouts,
)
from tagflow.streaming import alerts as stream_alerts
from tagflow.streaming import ingest as stream_ingest
from tagflow.streaming import inventory as stream_inventory
from tagflow.streaming import reads as stream_reads

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sync_handheld_submissions": receiving.sync_handheld_submissions,
    "receive_handheld_scans": receiving.receive_handheld_scans,
    "receive_gate_scans": receiving.receive_gate_scans,
    "bridge_reads_to_gate_log": readers.bridge_reads_to_gate_log,
    "sync_picking_sessions": picking.sync_picking_sessions,
    "apply_picking_scans": receiving.apply_picking_scans,
    "ingest_reader_messages": readers.ingest_reader_messages,
    "sync_reads_by_id": readers.sync_reads_by_id,
    "sync_reads_latest": readers.sync_reads_latest,
    "sync_stock_entries": stock.sync_stock_entries,
    "full_inventory_refresh": refresh.full_inventory_refresh,
    "drain_backlog_capped": drain.drain_backlog_capped,
    "stream_inventory_refresh": stream_inventory.stream_inventory_refresh,
    "stream_reader_messages": stream_ingest.stream_reader_messages,
    "settled_reads": stream_reads.settled_reads,
    "dedupe_reads_ttl": reader_reports.dedupe_reads_ttl,
    "stream_skip_alerts": stream_alerts.stream_skip_alerts,
    "stream_reader_activity": stream_reads.stream_reader_activity,
    "apply_stock_sheet_first_match": stock.apply_stock_sheet_first_match,
    "export_vertical_sheet": stock.export_vertical_sheet,
    "new_reads_only": readers.new_reads_only,
    "merge_conflicts": audit.merge_conflicts,
    "submission_tag_counts": audit.submission_tag_counts,
    "tag_buffer": reader_reports.tag_buffer,
    "skip_alerts": audit.skip_alerts,
    "expire_skips": audit.expire_skips,
    "replay_skips": audit.replay_skips,
    "dedupe_skip_log": audit.dedupe_skip_log,
    "assign_submission_ids": audit.assign_submission_ids,
    "parse_entry_dates": stock.parse_entry_dates,
    "skip_reason_summary": audit.skip_reason_summary,
    "stage_run_history": audit.stage_run_history,
    "inventory_log_drift": audit.inventory_log_drift,
    "distinct_tags_per_reader_day_approx": reader_reports.distinct_tags_per_reader_day_approx,
    "read_burst_quantiles_approx": reader_reports.read_burst_quantiles_approx,
    "picked_tags_per_listing_day": audit.picked_tags_per_listing_day,
    "tour_duplicates": picking.tour_duplicates,
    "message_quality_report": readers.message_quality_report,
    "tag_first_receipt": audit.tag_first_receipt,
    "read_sessions_by_gap": reader_reports.read_sessions_by_gap,
    "reads_per_site_day": reader_reports.reads_per_site_day,
    "epc_mismatch_report": audit.epc_mismatch_report,
    "warehouse_name_variants": audit.warehouse_name_variants,
    "take_submission_batch": audit.take_submission_batch,
    "new_skip_rows": receiving.new_skip_rows,
    "apply_stage_summary": receiving.apply_stage_summary,
    "unpivot_stock_entries": stock.unpivot_stock_entries,
    "bad_quantity_cells": stock.bad_quantity_cells,
    "net_stock_deltas": stock.net_stock_deltas,
    "unmatched_stock_deltas": stock.unmatched_stock_deltas,
    "open_stock_entries": stock.open_stock_entries,
    "tick_stock_entries": stock.tick_stock_entries,
    "daily_stock_movements": stock.daily_stock_movements,
    "running_stock_balance": stock.running_stock_balance,
    "duplicate_stock_entries": stock.duplicate_stock_entries,
    "balance_key_conflicts": stock.balance_key_conflicts,
    "inventory_status_counts": audit.inventory_status_counts,
    "tag_movement_summary": audit.tag_movement_summary,
    "lost_tags": audit.lost_tags,
    "receiving_to_picking_turnaround": audit.receiving_to_picking_turnaround,
    "reader_hourly_activity": reader_reports.reader_hourly_activity,
    "reader_silence_gaps": reader_reports.reader_silence_gaps,
    "stuck_tag_detection": reader_reports.stuck_tag_detection,
    "ledger_duplicates": audit.ledger_duplicates,
    "ledger_orphans": audit.ledger_orphans,
    "pending_backlog_by_stage": audit.pending_backlog_by_stage,
    "explode_handheld_lists": audit.explode_handheld_lists,
    "explode_picking_lists": picking.explode_picking_lists,
    "explode_message_records": readers.explode_message_records,
    "latest_per_tag": audit.latest_per_tag,
    "latest_read_per_reader_epc": readers.latest_read_per_reader_epc,
    "pending_log_rows": receiving.pending_log_rows,
    "pending_log_rows_null_aware": audit.pending_log_rows_null_aware,
    "validate_tag_log": receiving.validate_tag_log,
    "completed_picking_sessions": picking.completed_picking_sessions,
    "lookup_session_tour": picking.lookup_session_tour,
    "apply_reader_messages": gate_messages.apply_reader_messages,
    "tag_location_history": whereabouts.tag_location_history,
    "linen_on_hand_by_day": whereabouts.linen_on_hand_by_day,
    "stocktake_variance": whereabouts.stocktake_variance,
    "linen_wash_cycles": whereabouts.linen_wash_cycles,
    "session_linen_by_sku": picking.session_linen_by_sku,
    "rebuild_inventory_from_log": refresh.rebuild_inventory_from_log,
    "apply_staged_reads": gate_messages.apply_staged_reads,
}


#: Jobs that write the next state of several tables to the output folder themselves.
WRITERS: dict[str, Callable[..., object]] = {
    "run_refresh": refresh.run_refresh,
    "run_stock_sync": stock.run_stock_sync,
    "run_skip_expiry": audit.run_skip_expiry,
    "run_reader_messages": gate_messages.run_reader_messages,
    "run_staged_reads": gate_messages.run_staged_reads,
    "run_read_log": readers.run_read_log,
    "run_inventory_rebuild": refresh.run_inventory_rebuild,
    "run_read_sync": readers.run_read_sync,
}


def main(argv: list[str]) -> int:
    most = 5 if argv[:1] == ["run_read_log"] else 4 if argv and argv[0] in WRITERS else 3
    if not 3 <= len(argv) <= most or argv[0] not in JOBS | WRITERS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS | WRITERS)))
        return 2
    from tagflow.session import build_session
    name, tables, out, *run_ts = argv
    spark = build_session(app_name=f"tagflow-{name}")
    if name in WRITERS:
        WRITERS[name](spark, tables, out, *run_ts)
        return 0
    JOBS[name](spark, tables).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
