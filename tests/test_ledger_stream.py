"""Late ledger rows and step totals: the same however files fall into batches, and after a restart."""

from __future__ import annotations

import itertools

import pytest

from ledgerlens.operators import cleaning, ledger_stats
from ledgerlens.session import fresh_path
from ledgerlens.sources import landing
from ledgerlens.streaming.ledger import LedgerStream, landing_stream
from tests.helpers import EDGE_CSV

HEADER = EDGE_CSV.split("\n")[0]
# Steps per landing file, made up for the test; a negative amount keeps a row from counting.
FILES = [[1, 2, 30], [100, 3, None], [4, 5, 97], [200, -1], [104, 105, 104], [9999], [300]]


def row(step, amount="5.0"):
    return f"{'' if step is None else step},transfer,{amount},C10001,10,5,C10002,0,5,0,0"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for i, steps in enumerate(FILES):
        text = "\n".join([HEADER, *map(row, steps), row(5000, "-1")])
        (folder / f"drop-{i}.csv").write_text(text)
    return str(folder)


def test_lateness_depends_on_files_only(spark, folder):
    expected, newest = [], None
    for i, steps in enumerate(FILES):
        expected += [(i, newest, s) for s in steps if s is not None and newest is not None and s <= newest - 96]
        newest = max([x for x in (newest, *steps) if x is not None])
    assert len(expected) == 5
    for sizes in ([7], [1] * 7, [2, 3, 2]):
        stream = LedgerStream(spark, fresh_path(spark, "late"), totals=True)
        names = iter(sorted(spark.read.text(folder).select("_metadata.file_path").distinct().toPandas()["file_path"]))
        for batch, size in enumerate(sizes):
            lines = landing.read_landing_lines(spark, list(itertools.islice(names, size)))
            stream.process(lines, batch)
            if batch == 1:
                stream.process(lines, batch)  # once more, as after a failure
        late = sorted((int(r.file_name[-5]), r.newest_step, r.step) for r in stream.late_rows().collect())
        assert late == expected, sizes
        _compare_totals(spark, folder, stream)


def _compare_totals(spark, folder, stream):
    """Totals equal those over all rows that are not late."""
    rows = cleaning.clean_rows(landing.parse_bronze_with_source(landing.read_landing_lines(spark, folder)), None, "file_name")
    late = stream.late_rows().select("file_name", "step").distinct()
    silver = cleaning.dedup_transactions(rows.join(late, ["file_name", "step"], "left_anti"))
    assert sorted(stream.step_totals().collect(), key=str) == sorted(ledger_stats.hourly_ledger_totals(silver).collect(), key=str)


def test_restarted_stream_lists_late_rows_once(spark, folder):
    root = fresh_path(spark, "late")
    for _ in range(2):
        stream = LedgerStream(spark, root, totals=True)
        stream.run(landing_stream(spark, folder, files_per_batch=100))
    assert stream.late_rows().count() == 5
