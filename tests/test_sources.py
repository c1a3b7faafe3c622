"""Test the readers on edge-case files. All malformed content here is synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.sources import catalog, crawler, delimited, files, tables
from quayside.sources.tables import FileSet
from quayside.storage.formats import BACKSLASH_PADDED, CsvDialect
from tests.support import assert_rows, file_table, make_tree, collect_tuples

CSV_PIECES = st.sampled_from(["a", " ", ",", '"', '""', "\n", "\r\n", "\\", "한"])


def parse_records(spark, content, dialect=CsvDialect()):
    parsed_df = delimited.parse_csv_records(file_table(spark, {"f": content}), dialect)
    return [
        cells
        for _, cells in sorted(collect_tuples(parsed_df.select("record_no", "cells")))
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(CSV_PIECES, max_size=25).map("".join), min_size=30, max_size=60)
)
def test_csv_parser_matches_standard_library(spark, contents):
    expected = []
    for file_no, content in enumerate(contents):
        header, *records = [
            *filter(None, csv.reader(io.StringIO(content, newline="")))
        ] or [None]
        expected += [
            (str(file_no), header, record_no, cells)
            for record_no, cells in enumerate(records, 1)
        ]
    files_df = file_table(
        spark, {str(file_no): content for file_no, content in enumerate(contents)}
    )
    assert_rows(delimited.parse_csv_records(files_df), expected)


def test_csv_parser_has_no_field_size_limit(spark):
    cell = 'x"\n,' * 200_000
    assert parse_records(
        spark, 'h\n1,"' + cell.replace('"', '""') + '",' + "y\r" * 200_000 + "z"
    ) == [["1", cell, "y\r" * 200_000 + "z"]]


def test_backslash_dialect(spark):
    content = 'h\r\n  a\t, " b\\"\\\\\\n,\r\n" ,c\\\r\n\r\n"",  ,"\\\\"\n   \n'
    assert parse_records(spark, content, BACKSLASH_PADDED) == [
        ["a", ' b"\\\\n,\r\n', "c\\"],
        ["", "", "\\"],
        [""],
    ]


def test_custom_separators_and_quotes(spark):
    assert parse_records(spark, "h\n'a|^'b'|\"c\"|", CsvDialect("|", "'", "^")) == [
        ["a|'b", '"c"', ""]
    ]
    assert parse_records(spark, 'h\n\t "a"\tb', CsvDialect("\t", trim=True)) == [
        ["", "a", "b"]
    ]
    with pytest.raises(ValueError):
        CsvDialect(separator="||")


def test_headers_of_empty_and_quoted_files(spark):
    files_df = file_table(
        spark, {"empty": "", "blank": "\r\n\n", "quoted": '\n"a,\nb",,c\r\n1'}
    )
    assert_rows(
        delimited.parse_csv_headers(files_df),
        [("empty", None), ("blank", None), ("quoted", ["a,\nb", "", "c"])],
    )


def test_swapped_columns_raise_header_mismatch_error(spark, tmp_path):
    source = make_tree(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "A,B\n3,4\n"})
    assert_rows(delimited.read_csv(spark, source).select("b"), [("2",), ("4",)])
    make_tree(tmp_path, {"3.csv": "b,a\n6,5\n"})
    for df in (
        delimited.read_csv(spark, source),
        catalog.create_external_table(spark, "test_swapped", source),
    ):
        with pytest.raises(Exception, match="header does not conform"):
            df.collect()


def test_load_order_follows_file_and_line_order(spark, tmp_path):
    numbers = iter(range(3000))
    contents = {
        f"{name}.csv": "n\n" + "".join(f"{next(numbers)}\n" for _ in range(num_rows))
        for name, num_rows in [("a", 10), ("b", 2000), ("c", 990)]
    }
    df = delimited.with_load_order(
        delimited.read_csv(spark, make_tree(tmp_path, contents), "n int")
    )
    assert collect_tuples(df.orderBy("load_order").select("n")) == [
        (n,) for n in range(3000)
    ]


def test_undecodable_bytes_in_lines_are_replaced(spark):
    assert_rows(
        files.read_lines(file_table(spark, {"f": b"a\xff\r\n\n", "g": b""})),
        [("f", 1, "a\ufffd"), ("f", 2, "")],
    )


def test_files_are_decoded_strictly_with_declared_encoding(spark):
    contents = {
        "korean": "비누".encode("euc-kr"),
        "wide": "비누".encode("utf-16"),
        "marked": "\ufeff비누",
        "invalid": b"ab\xff",
        "unknown": "ab",
        "not text": "YQ==",
    }
    encodings = {
        "korean": "EUC-KR",
        "wide": "UTF-16",
        "unknown": "runic",
        "not text": "base64",
    }
    decoded = dict(
        collect_tuples(files.decode_files(file_table(spark, contents, encodings)))
    )
    assert decoded == dict.fromkeys(
        ["korean", "wide", "marked"], "비누"
    ) | dict.fromkeys(["invalid", "unknown", "not text"])


def test_crawling_registers_typed_partitioned_tables(spark, tmp_path):
    contents = {
        "in/Sales 1/01/a.csv": 'id,"Sum, k$",ID\n007,1,x\n-2,99999999999999999999\n',
        "in/Sales 1/02/b.csv": "note,id\n 1,3,surplus\n",
        "in/Sales 1/03/c.csv": "unused\n",
        "in/Sales 1/03/empty.csv": "",
        "in/Sales 1/too-shallow.csv": "other\n1\n",
    }
    columns_df = crawler.crawl(
        file_table(spark, contents), "in", str(tmp_path), "test_"
    ).drop("table_name", "position")
    assert_rows(
        columns_df,
        [
            ("id", "bigint", 3, 2),
            ("Sum, k$", "double", 2, 1),
            ("ID", "string", 1, 1),
            ("note", "string", 1, 1),
            ("unused", "string", 0, 1),
        ],
    )
    table_name = "test_" + crawler.to_catalog_table_name("Sales 1")
    assert spark.table(table_name).columns == [
        "id",
        "note",
        "unused",
        "Sum, k$",
        "ID_2",
        "partition_0",
    ]
    assert_rows(
        spark.table(table_name).filter("partition_0 = '02'"),
        [(3, " 1", None, None, None, "02")],
    )

    existing_tables = {table.name for table in spark.catalog.listTables()}
    crawler.crawl(
        file_table(spark, {"in/Sales 1/04/d.csv": "id\nx\n"}),
        "in",
        str(tmp_path),
        "test_",
    )
    assert {table.name for table in spark.catalog.listTables()} == existing_tables
    assert_rows(spark.table(table_name), [("x", "04")])


def test_digit_only_columns_are_coerced_to_integers(spark):
    files_df = file_table(spark, {"in/t/d/a.csv": 'a,b,c\n"\u00a00\r07",1,\n, 1.5, \n'})
    profile_df = crawler.digit_profile(files_df, "in")
    assert_rows(
        profile_df.drop("table_name", "position"),
        [
            ("a", 1, 0, True, 7, 7),
            ("b", 1, 1, False, None, None),
            ("c", 0, 0, False, None, None),
        ],
    )
    assert_rows(
        crawler.coerce_tables(files_df, "in", profile_df)["t"],
        [(7, "1", None, "d"), (None, "1.5", None, "d")],
    )


def test_recreating_external_table_preserves_data_files(spark, tmp_path):
    source = make_tree(tmp_path / "it's here", {"a.csv": 'Age,"Sum, k$"\n1,"x\ny"\n'})
    for _ in range(2):
        df = catalog.create_external_table(spark, "default.test_external", source)
    assert df.dtypes == [("Age", "string"), ("Sum, k$", "string")]
    assert_rows(df, [("1", "x\ny")])


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("test_managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, "test_managed", FileSet(str(tmp_path), "json", "id bigint")
        )
    assert_rows(catalog.scan_table(spark, "test_managed"), [(0,)])


def test_query_files_leaves_temp_views_unchanged(spark, tmp_path):
    root = make_tree(tmp_path, {"a.csv": "k,v\n01,2\n1,3\n", "b.json": '{"k":"01"}\n'})
    spark.range(1).createOrReplaceTempView("lefts")
    result_df = tables.query_files(
        spark,
        "SELECT v FROM lefts JOIN rights USING (k)",
        lefts=FileSet(f"{root}/a.csv", "csv", "k string, v int"),
        rights=FileSet(f"{root}/b.json", "json"),
    )
    assert_rows(result_df, [(2,)])
    assert spark.table("lefts").columns == ["id"] and not spark.catalog.tableExists(
        "rights"
    )
