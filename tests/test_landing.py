"""CSV landing lines to bronze rows, and the validation report."""

from __future__ import annotations

import math

from ledgerlens.sources import landing
from tests.helpers import lines_df

HEADER = "﻿step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


def test_parse_rules(spark):
    text = "\n".join([
        HEADER,
        "1,PAYMENT,10.50,C1,20,9.5,\"M1\",0,0,0,0\r",
        "",
        " 2 , transfer ,1e3,C2,NaN,Infinity,C3,0,0,0,0,extra",
        "12.0,CASH_OUT,$40.00,C4,N/A,1,C5",
        "x,,abc,,,,,,,,",
    ])
    rows = landing.parse_bronze(lines_df(spark, text)).collect()
    assert len(rows) == 4
    a, b, c, d = rows
    assert (a.step, a.type, a.amount, a.nameDest, a.isFlaggedFraud) == (1, "PAYMENT", 10.5, "M1", 0)
    assert (b.step, b.type, b.amount) == (2, " transfer ", 1000.0)
    assert math.isnan(b.oldbalanceOrg) and b.newbalanceOrig == float("inf")
    assert (c.step, c.amount, c.oldbalanceOrg, c.nameDest, c.oldbalanceDest) == (None, None, None, "C5", None)
    assert (d.step, d.type, d.amount, d.nameOrig) == (None, None, None, None)


def test_validation_report(spark):
    text = "\n".join([
        HEADER,
        "1,PAYMENT,10.50,C1,20,9.5,M1,0,0,0,0",
        "2,PAYMENT,1,000.00,C1,20,9.5,M1,0,0,0,0",
        "12.0,PAYMENT,abc,C1,,9.5,M1,0,0,0,0",
        "3,PAYMENT,5",
        "",
    ])
    got = {r.line_no: (r.n_fields, r.bad_columns, r.reason) for r in landing.validation_report(lines_df(spark, text)).collect()}
    # The split "1,000.00" shifts later cells, so two numeric columns hold text as well.
    assert got == {3: (12, "oldbalanceOrg,oldbalanceDest", "field_count"), 4: (11, "step,amount", "bad_cell"),
                   5: (3, "", "field_count")}


def test_landing_files_end_to_end(spark, tmp_path):
    from ledgerlens.operators.cleaning import silver_transform
    from ledgerlens.plans.medallion import medallion_pipeline
    from tests.helpers import EDGE_CSV

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "drop-000.csv").write_text(EDGE_CSV + "\n", encoding="utf-8")
    lines = landing.read_landing_lines(spark, str(folder))
    assert lines.count() == 12
    assert landing.parse_bronze(lines).count() == 11
    scanned = landing.csv_scan_typed(spark, str(folder))
    assert scanned.count() == 11 and scanned.filter("step IS NULL").count() == 1
    gold = medallion_pipeline(spark, str(folder), "landing_test")
    assert gold.count() == 5
    assert silver_transform(landing.parse_bronze(lines), None).count() == 6
