"""Small records that point to the current version of a table survive crashes and never hide damage."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerlens.session import latest_note, write_note


def test_the_last_complete_note_counts(spark, tmp_path):
    notes = f"file://{tmp_path}/notes"
    assert latest_note(spark, notes) is None
    write_note(spark, notes, 0, path="v0")
    write_note(spark, notes, 1, path="v1")
    assert latest_note(spark, notes) == {"path": "v1"}
    # A crash before a note is complete leaves a folder without a file.
    (tmp_path / "notes/00000000000000000002/1").mkdir(parents=True)
    assert latest_note(spark, notes) == {"path": "v1"}
    write_note(spark, notes, 1, path="again")
    assert latest_note(spark, notes) == {"path": "again"}
    last = max(Path(tmp_path, "notes").glob("*/*/part-*"))
    last.write_text("")
    last.with_name(f".{last.name}.crc").unlink()
    with pytest.raises(RuntimeError, match="damaged"):
        latest_note(spark, notes)
