"""Follow-up jobs: revaluations still missing after an anomaly, and resolved rows that return."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costlens import config
from costlens.operators import followup, outcomes, prices
from costlens.operators.facts import net_postings
from costlens.plans import build
from costlens.sources.tables import Tables


def posting_backlog_value(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Per org and week: anomalous site rows, and the money in those with no manual
    revaluation posted within `days` days.

    Finance uses it to see how much flagged stock value is still waiting for a
    correction, and whether the backlog grows from week to week.
    """
    t = Tables(spark, data_dir)
    anomalous = followup.anomalous_site_rows(build.hierarchy_scored(t, as_of, lookback, priced=False))
    return followup.posting_backlog(anomalous, net_postings(t.ledger()), days)


def series_reopen_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    days: int = config.REOPEN_DAYS,
) -> DataFrame:
    """Per org and department: rows reviewers marked Resolved, and the share whose
    series turns anomalous again within `days` days.

    A high rate says a resolution did not fix the cost, or the detector keeps
    flagging a pattern that reviewers accept.
    """
    t = Tables(spark, data_dir)
    anomalous = followup.anomalous_site_rows(build.hierarchy_scored(t, as_of, lookback, priced=False))
    start = config.window_start(as_of, lookback)
    return followup.reopen_rate(
        build.current_decisions(t), anomalous, t.hierarchy(), start, as_of, days
    )


def unexplained_revaluations(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Per org and week: manual revaluations with no anomalous site row of the same org,
    site and article in the `days` days before, and their net and absolute amounts.

    The mirror of the posting backlog: money moved in the ledger that the
    detector never pointed at, either a miss of the detector or a correction
    made for another reason.
    """
    t = Tables(spark, data_dir)
    anomalous = followup.anomalous_site_rows(build.hierarchy_scored(t, as_of, lookback, priced=False))
    start = config.window_start(as_of, lookback)
    return followup.unexplained_revaluations(net_postings(t.ledger()), anomalous, start, as_of, days)


def price_change_cost_response(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    days: int = config.REOPEN_DAYS,
) -> DataFrame:
    """Per org and department: sell-price changes and the share followed within `days`
    days by an anomalous unit cost at the same site and article.

    A price change should leave the cost alone; a high share points at prices
    keyed as costs, or costs revalued together with prices.
    """
    t = Tables(spark, data_dir)
    anomalous = followup.anomalous_site_rows(build.hierarchy_scored(t, as_of, lookback, priced=False))
    start = config.window_start(as_of, lookback)
    changes = prices.price_changes(build.intervals(t, as_of), start, as_of)
    return followup.price_change_response(
        changes, anomalous, t.sites(), t.hierarchy(), start, as_of, days
    )


def anomaly_weekday_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org and weekday: anomalous site rows of the hierarchy horizon, the money they
    move and their share of the org's anomalous rows.

    Anomalies that cluster on one weekday usually come from a load or posting
    routine rather than from real cost moves.
    """
    t = Tables(spark, data_dir)
    anomalous = followup.anomalous_site_rows(build.hierarchy_scored(t, as_of, lookback, priced=False))
    return followup.weekday_profile(anomalous)


def cutoff_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[float] = config.BACKTEST_CUTOFFS,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Per org and z-score cut-off: precision and recall of peer-spread flags against the
    manual revaluations of the `days` days after them, to choose the cut-off."""
    t = Tables(spark, data_dir)
    detected = build.detected(t, as_of, lookback, priced=False)
    return outcomes.cutoff_backtest(detected, net_postings(t.ledger()), as_of, cutoffs, days)


def adjustment_settlement(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Decisions that require an adjustment, and whether the ledger shows it: posted, waiting or overdue."""
    t = Tables(spark, data_dir)
    detected = build.detected(t, as_of, lookback, priced=False)
    return outcomes.adjustment_settlement(build.decisions_log(t), net_postings(t.ledger()), detected, as_of, days)
