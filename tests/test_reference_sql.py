"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from ledgerlens.jobs import calls, chat, ledger, lookups
from ledgerlens.operators import calls as call_ops
from ledgerlens.operators import cleaning, conversations, ledger_stats, profiles
from ledgerlens.operators import lookups as lookup_ops
from tests.conftest import data_root

TABLES = ["ledger_raw", "lookup_calls", "chat_messages"]

CASES = {
    "gold_aggregate": (ledger.gold, lambda: profiles.reference_sql("gold_aggregate"), ["account_id"]),
    "ledger_severity": (ledger.ledger_severity, lambda: profiles.reference_sql("ledger_severity"), ["account_id"]),
    "severity_counts": (ledger.severity_counts, lambda: profiles.reference_sql("severity_counts"), ["severity"]),
    "top_discrepancy_accounts": (ledger.top_discrepancy_accounts, lambda: profiles.reference_sql("top_discrepancy_accounts"), ["rank"]),
    "integrity_rejects": (lambda s, d: cleaning.integrity_rejects(ledger.bronze(s, d)), lambda: cleaning.INTEGRITY_REJECTS_SQL, None),
    "duplicate_groups": (ledger.duplicate_groups, lambda: cleaning.DUPLICATE_GROUPS_SQL, ["step", "originator_id", "beneficiary_id", "amount", "tx_type"]),
    "hourly_ledger_totals": (ledger.hourly_ledger_totals, lambda: ledger_stats.reference_sql("hourly_ledger_totals"), ["step"]),
    "counterparty_edges": (ledger.counterparty_edges, lambda: ledger_stats.reference_sql("counterparty_edges"), ["originator_id", "beneficiary_id"]),
    "beneficiary_profiles": (ledger.beneficiary_profiles, lambda: ledger_stats.reference_sql("beneficiary_profiles"), ["beneficiary_id"]),
    "flag_confusion": (ledger.flag_confusion, lambda: ledger_stats.reference_sql("flag_confusion"), ["tx_type"]),
    "account_velocity": (ledger.account_velocity, lambda: ledger_stats.reference_sql("account_velocity"), ["account_id"]),
    "clamp_limit": (lookups.clamp_limit_job, lambda: lookup_ops.reference_sql("clamp_limit"), ["call_id"]),
    "profile_lookup_batch": (lookups.profile_lookup_batch, lambda: lookup_ops.reference_sql("profile_lookup_batch"), ["call_id"]),
    "lookup_status": (lookups.lookup_status, lambda: lookup_ops.reference_sql("lookup_status"), ["call_id"]),
    "hot_lookup_accounts": (lookups.hot_lookup_accounts, lambda: lookup_ops.reference_sql("hot_lookup_accounts"), ["rank"]),
    "failure_streaks": (calls.failure_streaks, lambda: call_ops.FAILURE_STREAKS_SQL, ["call_id"]),
    "call_bursts": (calls.call_bursts, lambda: call_ops.CALL_BURSTS_SQL, ["account_key", "burst_start"]),
    "service_health_hourly": (calls.service_health_hourly, lambda: call_ops.SERVICE_HEALTH_SQL, ["service", "hour"]),
    "latest_turn": (chat.latest_turn, lambda: conversations.LATEST_TURN_SQL, ["conv_id"]),
}


# The odd tables hold NULLs, repeated rows and repeated keys; they live beside the scales.
FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str):
    d = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b)
    if isinstance(a, float) or isinstance(b, float):
        if b is None or pd.isna(b):
            return False
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    job, sql, key = CASES[name]
    if not os.path.isdir(os.path.join(data_root(), folder)):
        pytest.skip(f"no {folder} tables")
    got = _normalize(job(spark, os.path.join(data_root(), folder)).toPandas())
    exp = _normalize(_duck(folder).execute(sql()).df())
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    cols = key or list(got.columns)
    got = got.sort_values(cols, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
    exp = exp.sort_values(cols, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in got.columns:
        g, e = got[c].tolist(), exp[c].tolist()
        bad = [i for i, (x, y) in enumerate(zip(g, e)) if not _same(x if not pd.isna(x) else None, y if not pd.isna(y) else None)]
        assert not bad, (c, [(g[i], e[i]) for i in bad[:3]])
