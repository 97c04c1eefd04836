from __future__ import annotations

from orderloom.operators.frames import empty_frame
from orderloom.storage import Location


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = ["_log", "a, b", "100%20", "month=2018-01-01", "two\nlines", "größe #1?"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, str(tmp_path))
    assert folder.names() == sorted(names) and folder.visible_names() == sorted(
        names[1:]
    )
    assert (folder / "_log").names() == (folder / "absent").names() == []


def test_empty_frame_has_requested_schema(spark):
    df = empty_frame(spark, "`a.b` int NOT NULL, row struct<x: decimal(10,2)>")
    assert (
        df.dtypes == [("a.b", "int"), ("row", "struct<x:decimal(10,2)>")]
        and df.isEmpty()
    )
