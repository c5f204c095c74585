"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlens.schemas import BRONZE

# The edge ledger: a headed CSV whose rows each exercise one cleaning rule.
EDGE_CSV = """step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud
1,PAYMENT,100.00,C10001,500.00,400.00,M20001,0,0,0,0
2, transfer ,50.25, C10001 ,400.00,349.75,C20002,0,50.25,0,0
2,TRANSFER,50.25,C10001,400.00,349.75,C20002,0,50.25,0,0
3,CASH_OUT,1000.00,C10002,500.00,0,C20003,0,1000.00,1,1
4,CASH_IN,200.00,C10003,100.00,300.00,C20004,200.00,0,0,0
5,DEBIT,0,C10004,,10.00,C20005,0,0,0,
6,PAYMENT,-1.00,C10001,10.00,11.00,M20001,0,0,0,0
7,PAYMENT,abc,C10001,10.00,10.00,M20001,0,0,0,0
8,PAYMENT,5.00,,10.00,5.00,M20001,0,0,0,0
9,PAYMENT,5.00,C10001,10.00,5.00, ,0,0,0,0
x,,0.10,C10005,0.30,0.20,M20001,0,0,0,0"""


def lines_df(spark: SparkSession, text: str, file_name: str = "drop-000.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def bronze_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, BRONZE)


CALL_SCHEMA = (
    "call_id long, called_at timestamp, received_at timestamp, conv_id long, service string, "
    "tool string, account_id string, row_limit string, ok boolean, latency_ms int"
)

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def calls_df(spark: SparkSession, rows):
    """rows: (call_id, seconds, service, account_id, ok[, tool, row_limit])."""
    full = []
    for r in rows:
        call_id, sec, service, account, ok = r[:5]
        tool = r[5] if len(r) > 5 else "risk_profile"
        limit = r[6] if len(r) > 6 else None
        full.append((call_id, at(sec), at(sec), None, service, tool, account, limit, ok, 100 if ok else 30000))
    return spark.createDataFrame(full, CALL_SCHEMA)


MESSAGE_SCHEMA = "msg_id long, conv_id long, turn int, role string, text string, sent_at timestamp, review_label int"


def messages_df(spark: SparkSession, rows):
    """rows: (msg_id, conv_id, turn, role, text[, seconds])."""
    full = [(r[0], r[1], r[2], r[3], r[4], at(r[5] if len(r) > 5 else r[2]), None) for r in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)
