"""File-by-file merge: equals a full refresh, and applying a file again changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlens.operators.cleaning import silver_transform
from ledgerlens.operators.profiles import risk_profiles
from ledgerlens.plans.medallion import IncrementalLedger
from ledgerlens.session import fresh_path
from ledgerlens.sources import landing
from tests.helpers import lines_df

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
FILES = {
    "a.csv": ["1,PAYMENT,100.00,C1,500.00,400.00,M1,0,0,0,0", "2,TRANSFER,50.00,C2,100.00,50.00,C3,0,0,0,0"],
    # A near copy of a.csv's first row with the system flag raised: it must replace the survivor.
    "b.csv": ["1,PAYMENT,100.00,C1,500.00,400.00,M1,0,0,0,1", "30,CASH_OUT,10.00,C3,10.00,0.00,C4,0,0,0,0"],
    # Filed late: a row for day 1 arriving with day 2 rows, and an exact repeat.
    "c.csv": ["3,DEBIT,5.00,C2,50.00,45.00,C5,0,0,0,0", "30,CASH_OUT,10.00,C3,10.00,0.00,C4,0,0,0,0", "x,,1.00,C6,,,C7,,,,"],
}


def _lines(spark):
    frames = [lines_df(spark, "\n".join([HEADER] + rows), name) for name, rows in FILES.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_merge_equals_full_refresh_and_repeat_is_noop(spark):
    lines = _lines(spark)
    ledger = IncrementalLedger(spark, fresh_path(spark, "test-incremental"))
    for name in sorted(FILES):
        assert ledger.apply_file(lines.filter(F.col("file_name") == name), name)
    assert not ledger.apply_file(lines.filter(F.col("file_name") == "a.csv"), "a.csv")
    full = risk_profiles(silver_transform(landing.parse_bronze(lines), None))
    got = ledger.gold()
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()
    c1 = got.filter(F.col("account_id") == "C1").collect()[0]
    assert c1.total_transactions == 1 and c1.has_prior_system_flags == 1
    # A new ledger object on the same folder resumes from the recorded files.
    again = IncrementalLedger(spark, ledger.root)
    assert again.applied_files() == set(FILES)
    assert not again.apply_file(lines.filter(F.col("file_name") == "b.csv"), "b.csv")


def test_files_merged_together_equal_a_full_refresh(spark):
    lines = _lines(spark)
    ledger = IncrementalLedger(spark, fresh_path(spark, "test-incremental"))
    assert ledger.apply_files(lines.filter("file_name = 'a.csv'"), ["a.csv"]) == ["a.csv"]
    # a.csv is among the lines again, and must not count again.
    assert ledger.apply_files(lines, sorted(FILES)) == ["b.csv", "c.csv"]
    full = risk_profiles(silver_transform(landing.parse_bronze(lines), None))
    got = ledger.gold()
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()
    assert IncrementalLedger(spark, ledger.root).applied_files() == set(FILES)
