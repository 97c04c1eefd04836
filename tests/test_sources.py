"""Tests for CSV I/O, dated files and the workspace. All malformed values and files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.functions.cells import cell_text, split_record
from orderloom.schema import (
    BATCH_RECORDS,
    INT,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    TEXT,
)
from orderloom.session import scoped_settings
from orderloom.sources.batches import land_records, parse_typed_records
from orderloom.sources.csv_files import (
    read_inferred,
    read_text,
    read_typed,
    write_csv,
    write_single_file,
)
from orderloom.sources.mapped_files import ColumnMapping, MissingColumns, read_mapped
from orderloom.sources.tables import SourceTables
from orderloom.workspace import materialize, get_shared_folder
from tests.awkward import TEXTS
from tests.support import assert_same_rows, batch_rows, make_df, collect_rows

LOAD_DATE = date(2018, 9, 15)
EDGE_CASE_TEXTS = [*TEXTS, "\r", "\n", '""', '",', "\t", "x" * 70_000]


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_csv_round_trip_preserves_text(spark, tmp_path, keep_empty_text):
    reviews_df = make_df(
        spark, REVIEWS, [(text, "o", 1, text, text) for text in EDGE_CASE_TEXTS]
    )
    columns = ["review_id", "review_score", "review_comment_message"]
    write_csv(reviews_df.select(*columns), str(tmp_path / "t.csv"), keep_empty_text)
    expected = [text if keep_empty_text else text or None for text in EDGE_CASE_TEXTS]
    actual_df = read_text(spark, str(tmp_path / "t.csv"), columns, keep_empty_text)
    assert_same_rows(actual_df, [(text, "1", text) for text in expected])


def test_csv_round_trip_preserves_fractional_seconds(spark, tmp_path):
    items_df = make_df(
        spark, ORDER_ITEMS, [("o", -1, "p", "s", "2017-10-15 00:30:00.000125", "-0.10")]
    )
    write_csv(items_df, str(tmp_path / "t.csv"))
    assert_same_rows(
        read_typed(spark, str(tmp_path / "t.csv"), ORDER_ITEMS), collect_rows(items_df)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_typed_maps_columns_by_position_and_nulls_malformed_values(
    spark, tmp_path, line_end
):
    records = [
        "any,names",
        "o1,abc,p,s,2018-02-30 00:00:00,1.239,2",
        "o2,2",
        "o3,3,p,s,2018-01-02 03:04:05,100000000,0.5,surplus",
    ]
    (tmp_path / "t.csv").write_text(line_end.join(records) + line_end, newline="")
    assert collect_rows(read_typed(spark, str(tmp_path / "t.csv"), ORDER_ITEMS)) == [
        ("o1", None, "p", "s", None, None, Decimal("2.00")),
        ("o2", 2, None, None, None, None, None),
        ("o3", 3, "p", "s", datetime(2018, 1, 2, 3, 4, 5), None, Decimal("0.50")),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_text_parses_python_csv_writer_output(
    spark, tmp_path, line_end, single_line, quoting
):
    rng = random.Random(0)
    alphabet = 'a ,"\\😀' + "\r\n" * (not single_line)
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 4, 300])))
        for _ in range(3_000)
    ]
    rows = [(str(row_id), *rng.choices(texts, k=2)) for row_id in range(12_000)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [("n", "a", "b"), *rows]
        )

    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        actual_df = read_text(
            spark, str(tmp_path / "t.csv"), ["n", "a", "b"], single_line=single_line
        )
        assert (
            actual_df.select(F.spark_partition_id()).distinct().count() > 4
        ) == single_line
        assert_same_rows(
            actual_df, [tuple(cell or None for cell in row) for row in rows]
        )


@pytest.mark.parametrize("single_line", [False, True])
def test_read_text_handles_unescaped_quotes_and_leading_blank_line(
    spark, tmp_path, single_line
):
    (tmp_path / "t.csv").write_text('\nn,a\n1,5" disk\n2,plain\n3,8" disk\n')
    actual_df = read_text(
        spark, str(tmp_path / "t.csv"), ["n", "a"], single_line=single_line
    )
    assert collect_rows(actual_df) == [
        ("1", '5" disk'),
        ("2", "plain"),
        ("3", '8" disk'),
    ]


def test_split_record_matches_python_csv_module(spark):
    rng = random.Random(0)
    cells = [
        "".join(rng.choices('a ,"\\\r\n😀', k=rng.randrange(5))) for _ in range(2000)
    ]
    rows = [rng.sample(cells, rng.randint(2, 6)) for _ in range(500)]
    rows.append(['",' * 50_000, ""])
    record_texts = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        record_texts.append(buffer.getvalue().removesuffix("\r\n"))
    records_df = make_df(
        spark, BATCH_RECORDS, batch_rows((LOAD_DATE, REVIEWS, record_texts))
    ).orderBy("record_id")
    split_df = records_df.select(
        F.transform(split_record(F.col("record_text")), cell_text)
    )
    assert [cells for (cells,) in split_df.collect()] == [
        [cell or None for cell in row] for row in rows
    ]


def test_schema_inference_keeps_specified_columns_as_strings(spark, tmp_path):
    (tmp_path / "t.csv").write_text("name,weight\n007,1\n008,2\n")
    assert collect_rows(
        read_inferred(spark, str(tmp_path / "t.csv"), keep_as_text=["name"])
    ) == [("007", 1), ("008", 2)]


def test_write_single_file_overwrites_and_keeps_header_when_empty(spark, tmp_path):
    path = tmp_path / "report.csv"
    write_single_file(spark.range(3, numPartitions=1), str(path))
    assert path.read_text() == "id\n0\n1\n2\n"
    write_single_file(spark.range(0), str(path))
    assert path.read_text() == "id\n"


def test_land_records_splits_large_files_into_parts_with_headers(
    spark, tmp_path, awkward_dir
):
    records_df = SourceTables(spark, awkward_dir).batch_records
    files = land_records(records_df, str(tmp_path), [REVIEWS], records_per_part=20)
    parts = list((tmp_path / "2018-10-01" / "order_reviews.csv").rglob("part-*"))
    assert len(parts) > 3 and all(
        part.read_text().startswith(",".join(REVIEWS.columns) + "\n") for part in parts
    )
    assert_same_rows(
        files.read_all(REVIEWS),
        collect_rows(parse_typed_records(records_df, REVIEWS).drop("record_id")),
    )


def test_missing_files_are_skipped_and_landed_files_are_not_overwritten(
    spark, tmp_path
):
    records_df = make_df(
        spark, BATCH_RECORDS, batch_rows((LOAD_DATE, SELLERS, ["s1,1,Alba,AA"]))
    )
    files = land_records(records_df, str(tmp_path))
    assert (
        files.read(LOAD_DATE, PAYMENTS) is None and files.read_all(PAYMENTS).isEmpty()
    )
    with pytest.raises(FileExistsError):
        land_records(records_df, str(tmp_path))


MAPPING = [ColumnMapping("id", "key", TEXT), ColumnMapping("n", "amount", INT)]


def test_read_mapped_resolves_columns_from_each_file_header(spark, tmp_path):
    contents = {
        "a.csv": "id,n\nx,1\n",
        "b.csv": "extra,n,id\n?,12x,y\n",
        "c.csv": "ID,n\nz,3\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    mapped = read_mapped(spark, [str(tmp_path / name) for name in contents], MAPPING)
    assert_same_rows(mapped.rows.drop("file_path"), [("x", 1), ("y", None)])
    assert mapped.refused == {str(tmp_path / "c.csv"): ["id"]}
    with pytest.raises(MissingColumns, match="c.csv lacks id"):
        mapped.all_rows()


def test_read_mapped_ignores_blank_duplicate_and_case_variant_extra_columns(
    spark, tmp_path
):
    contents = {
        "blank.csv": "id,n,\na,1,\n",
        "repeated.csv": "\ufeffid,note,note,n\r\nb,x,y,2\r\n",
        "parts.csv/0": "ID,id,n,file_path\nX,c,3,\n",
        "parts.csv/1": "id,ID,n,file_path\nd,X,4,\n",
        "long.csv": f'"{"two lines" * 1_000}\n",_metadata,file_path,id,n\n,,,e,5\n',
        "lacking.csv": "ID,ID,n\nz,z,9\n",
    }
    (tmp_path / "parts.csv").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"n,id\n6,f\n"))
    mapped = read_mapped(spark, [str(path) for path in tmp_path.iterdir()], MAPPING)
    assert_same_rows(mapped.rows.drop("file_path"), zip("abcdef", range(1, 7)))
    assert mapped.refused == {str(tmp_path / "lacking.csv"): ["id"]}


def test_read_mapped_fails_on_mismatched_part_file_headers(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("id,n\nx,1\n")
    (tmp_path / "part-1.csv").write_text("n,id\n2,y\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_mapped(spark, [str(tmp_path)], MAPPING).all_rows().collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(5), "numbers").inputFiles()
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("crlf_part", range(3))
def test_read_text_detects_line_ending_per_part_file(spark, tmp_path, crlf_part):
    line_ends = ["\r\n" if part == crlf_part else "\n" for part in range(3)]
    for part, end in enumerate(line_ends):
        (tmp_path / f"part-{part}.csv").write_bytes(
            f'id,text{end}{part},"one{end}two"{end}'.encode()
        )
    expected = [(str(part), f"one{end}two") for part, end in enumerate(line_ends)]
    assert_same_rows(read_text(spark, str(tmp_path), ["id", "text"]), expected)
