"""Command-line runner: list the jobs, or run one and write its result.

    python -m costlens.cli list
    python -m costlens.cli run peer_spread_detection --data /data/stock --out /tables/detection
    python -m costlens.cli run decision_log_append --data /data/stock --out /tables/decisions
    python -m costlens.cli run chosen_level_detection --data /data/stock --level org,department --level org,state

Each job writes the way its table is kept: most results replace the table in
full; scored_detection and queue_backfill replace the days of their range and
leave all others; the hierarchy outputs are partitioned by level; the decision
log is appended to, with rejected submissions in ``<out>_quarantine``.  Streaming
jobs keep their own tables under the session's shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from costlens.plans import (
    decisions,
    diagnostics,
    followup,
    hierarchy,
    inputs,
    investigate,
    peer,
    review,
    streams,
)
from costlens.session import build_session
from costlens.sources import sinks
from costlens.sources.decisions import as_submitted, validate_decisions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "snapshot_latest": inputs.snapshot_latest,
    "snapshot_quarantine": inputs.snapshot_quarantine,
    "late_snapshot_audit": inputs.late_snapshot_audit,
    "price_intervals": inputs.price_intervals,
    "daily_sell_price": inputs.daily_sell_price,
    "price_change_events": inputs.price_change_events,
    "daily_sales_rollup": inputs.daily_sales_rollup,
    "net_ledger_postings": inputs.net_ledger_postings,
    "key_trim_mismatch_audit": inputs.key_trim_mismatch_audit,
    "peer_baseline": peer.peer_baseline,
    "peer_spread_detection": peer.peer_spread_detection,
    "scored_detection": peer.scored_detection,
    "flag_counts": peer.flag_counts,
    "top_expected_value": peer.top_expected_value,
    "price_coverage": peer.price_coverage,
    "below_cost_selling": peer.below_cost_selling,
    "org_cost_index": peer.org_cost_index,
    "inclusive_spread": peer.inclusive_spread,
    "realised_price_baseline": peer.realised_price_baseline,
    "relative_impact": peer.relative_impact,
    "spread_differences": peer.spread_differences,
    "adaptive_cutoff_flags": peer.adaptive_cutoff_flags,
    "anomaly_runs": peer.anomaly_runs,
    "widespread_anomalies": investigate.widespread_anomalies,
    "top_widespread": investigate.top_widespread,
    "systemic_candidates": investigate.systemic_candidates,
    "site_breakdown": investigate.site_breakdown,
    "ranked_site_ends": investigate.ranked_site_ends,
    "signed_breadth": investigate.signed_breadth,
    "series_history": investigate.series_history,
    "top_cost_jumps": investigate.top_cost_jumps,
    "approx_anomalous_sites": investigate.approx_anomalous_sites,
    "impact_quantiles": investigate.impact_quantiles,
    "hierarchy_panel": hierarchy.hierarchy_panel,
    "hierarchy_rollup": hierarchy.hierarchy_rollup,
    "hierarchy_detection": hierarchy.hierarchy_detection,
    "hierarchy_change_history": hierarchy.hierarchy_change_history,
    "significant_series": hierarchy.significant_series,
    "rolled_level_anomalies": hierarchy.rolled_level_anomalies,
    "level_anomaly_counts": hierarchy.level_anomaly_counts,
    "department_impact": hierarchy.department_impact,
    "error_weighted_impact": hierarchy.error_weighted_impact,
    "posting_vs_movement": hierarchy.posting_vs_movement,
    "hierarchy_level_history": hierarchy.hierarchy_level_history,
    "decision_log_append": decisions.decision_log_append,
    "latest_decisions": decisions.latest_decisions,
    "decision_outcomes": decisions.decision_outcomes,
    "decision_latency_quantiles": decisions.decision_latency_quantiles,
    "grid_export_decode": decisions.grid_export_decode,
    "bulk_decision_stamp": decisions.bulk_decision_stamp,
    "record_schema_inference": decisions.record_schema_inference,
    "review_view": review.review_view,
    "suppress_reviewed": review.suppress_reviewed,
    "reviewer_backlog": review.reviewer_backlog,
    "decision_coverage": review.decision_coverage,
    "review_queue": review.review_queue,
    "review_dates": review.review_dates,
    "review_facet_filter": review.review_facet_filter,
    "impact_by_article": review.impact_by_article,
    "anomaly_population": review.anomaly_population,
    "anomaly_points": review.anomaly_points,
    "sign_label_counts": review.sign_label_counts,
    "single_value_attributes": review.single_value_attributes,
    "article_drilldown": review.article_drilldown,
    "site_timeseries": review.site_timeseries,
    "net_impact_by_site": review.net_impact_by_site,
    "impact_histogram": review.impact_histogram,
    "snapshot_stream_merge": streams.snapshot_stream_merge,
    "stream_daily_stock_totals": streams.stream_daily_stock_totals,
    "decision_log_stream_append": streams.decision_log_stream_append,
    "stationarity_screen": diagnostics.stationarity_screen,
    "cointegration_screen": diagnostics.cointegration_screen,
    "error_model_fit": diagnostics.error_model_fit,
    "peer_spread_history": peer.peer_spread_history,
    "peer_group_size_profile": peer.peer_group_size_profile,
    "posting_backlog_value": followup.posting_backlog_value,
    "series_reopen_rate": followup.series_reopen_rate,
    "detector_agreement": investigate.detector_agreement,
    "unexplained_revaluations": followup.unexplained_revaluations,
    "restatement_value_change": inputs.restatement_value_change,
    "persistent_below_cost": peer.persistent_below_cost,
    "decision_consistency": decisions.decision_consistency,
    "price_change_cost_response": followup.price_change_cost_response,
    "series_gap_report": peer.series_gap_report,
    "revaluation_by_user_type": inputs.revaluation_by_user_type,
    "unit_split_audit": peer.unit_split_audit,
    "anomaly_weekday_profile": followup.anomaly_weekday_profile,
    "department_cost_drift": peer.department_cost_drift,
    "site_anomaly_concentration": hierarchy.site_anomaly_concentration,
    "review_turnaround_by_department": decisions.review_turnaround_by_department,
    "shared_cost_changes": peer.shared_cost_changes,
    "margin_at_peer_cost": peer.margin_at_peer_cost,
    "cutoff_backtest": followup.cutoff_backtest,
    "adjustment_settlement": followup.adjustment_settlement,
    "spread_half_life": diagnostics.spread_half_life,
    "flag_revisions": peer.flag_revisions,
    "queue_backfill": review.queue_backfill,
    "chosen_level_detection": hierarchy.chosen_level_detection,
}

# Tables partitioned by hierarchy level.
BY_LEVEL = {"hierarchy_rollup", "hierarchy_detection", "hierarchy_change_history", "significant_series", "chosen_level_detection"}


def default(job: Job, name: str) -> object:
    """The default value of a job's parameter."""
    return inspect.signature(job).parameters[name].default


def write_result(name: str, df: DataFrame, out: str, options: Mapping[str, object] | None = None) -> None:
    """Write one job's result the way its table is kept; `options` are the parameters that the job was given."""
    given = options or {}

    def value(parameter: str) -> object:
        return given.get(parameter, default(JOBS[name], parameter))

    if name == "scored_detection":
        as_of = value("as_of")
        sinks.replace_days(df, out, "day", as_of - dt.timedelta(days=value("lookback")), as_of)
    elif name == "queue_backfill":
        sinks.replace_days(df, out, "run_day", value("first_day"), value("last_day"))
    elif name == "decision_log_append":
        sinks.append_decisions(df, out, f"{out}_quarantine")
    elif name == "bulk_decision_stamp":
        sinks.append_decisions(validate_decisions(as_submitted(df)), out, f"{out}_quarantine")
    elif name == "snapshot_latest":
        sinks.upsert_snapshot(df, out)
    elif name in BY_LEVEL:
        sinks.write_levels(df, out)
    else:
        sinks.overwrite_table(df, out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="costlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--as-of", type=dt.date.fromisoformat, help="last reported day, as YYYY-MM-DD")
    run.add_argument("--first-day", type=dt.date.fromisoformat, help="first day of a job over a range of runs")
    run.add_argument("--last-day", type=dt.date.fromisoformat, help="last day of a job over a range of runs")
    run.add_argument("--org", action="append", dest="orgs", help="a sales organisation to analyse; repeat for several")
    run.add_argument("--exclude", action="append", dest="excluded", help="an article to leave out; repeat for several")
    run.add_argument("--level", action="append", dest="levels", type=lambda x: x.split(","), help="columns of a level, joined by commas; repeat for several")
    run.add_argument("--out", help="table to write; without it, print the first rows")
    run.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    named = ("as_of", "first_day", "last_day", "orgs", "excluded", "levels")
    options = {x: getattr(args, x) for x in named if getattr(args, x) is not None}
    unknown = options.keys() - inspect.signature(JOBS[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data, **options)
    if args.out:
        write_result(args.job, df, args.out, options)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
