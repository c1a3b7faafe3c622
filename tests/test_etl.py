"""Tests for the file-to-file ETL jobs, using small synthetic extracts with malformed records."""

import base64
import json

import pyarrow.parquet as pq

from quayside.etl import customers, text_files
from tests.support import assert_rows, file_table, make_tree, table, tree_contents

HEADER = "CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)\n"


def test_customer_join_appends_or_overwrites(spark, tmp_path):
    profiles_dir = make_tree(
        tmp_path / "profiles",
        {
            "1.csv": "customerid,gender\n10,old\n9,F\n,nobody\n",
            "2.csv": "customerid,gender\n10,\nx,M\n",
        },
    )
    spending_dir = make_tree(
        tmp_path / "spending",
        {"1.csv": 'CustomerID,score\n10,1\n10,1\n09,2\n9," 3\n"\nx,4\n,5\n'},
    )

    def run_etl(mode):
        paths = {
            name: f"{tmp_path}/{name}"
            for name in ("items_path", "export_path", "output")
        }
        return customers.customer_join_etl(
            spark,
            profiles_dir,
            spending_dir,
            table="test_joined",
            mode=mode,
            single_file=True,
            **paths,
        )

    expected = [(None, "M", "4"), (9, "F", " 3\n"), (10, None, "1"), (10, None, "1")]
    assert_rows(run_etl("append"), expected)
    assert_rows(run_etl("append"), expected * 2)
    assert_rows(run_etl("overwrite"), expected)
    (output_file,) = (tmp_path / "output").glob("*.csv")
    assert (
        output_file.read_text()
        == 'customerid,gender,score\n,M,4\n9,F," 3\n"\n10,,1\n10,,1\n'
    )
    assert any(
        b'{"customerid":"10"}' in content
        for content in tree_contents(tmp_path / "items_path").values()
    )


def test_clean_sort_preserves_all_rows_and_overwrites_output(spark, tmp_path):
    source_dir = make_tree(
        tmp_path / "in",
        {"a.csv": HEADER + "1, f ,4 2,3.7,10\n,,,,\n2,M,x,1e2,9\n2,M,x,1e2,9\n"},
    )
    for _ in range(2):
        customers.clean_sort_etl(spark, source_dir, f"{tmp_path}/out.csv", "test_raw")
    assert (
        tmp_path / "out.csv"
    ).read_text() == HEADER + ",,,,\n2,M,,,9\n2,M,,,9\n1, f ,42,3,10\n"


def test_clean_parquet_keeps_malformed_records(spark, tmp_path):
    records = (
        ' 1 ," a\\"\nb ",4 2,3.7,10\n01,"a\\"\nb",42,3,10,surplus\n2," "\n3,M,1,1,9\n'
    )
    customers.clean_parquet_etl(
        spark,
        make_tree(tmp_path / "in", {"a.csv": HEADER + records}),
        f"{tmp_path}/out",
    )
    output_table = pq.read_table(tmp_path / "out")
    assert output_table.column_names == [
        "CustomerID",
        "Gender",
        "Age",
        "Annual_Income",
        "Spending_Score",
    ]
    assert [tuple(row.values()) for row in output_table.to_pylist()] == [
        (2, None, None, None, None),
        (3, "M", 1, 1, 9),
        (1, 'a"\nb', 42, 3, 10),
    ]


def test_external_table_handles_header_in_file_or_as_data_row(spark, tmp_path):
    source_dir = make_tree(
        tmp_path / "in",
        {
            "a.csv": HEADER + "007,\u3000F,,-01,100\n7,F, ,-01,0100\n",
            "b.csv": HEADER + "00,f,4 2,3.70,9\n",
        },
    )
    expected = [("0", "f", "4 2", "3.70", "9"), ("7", "F", "NaN", "-01", "100")]
    output_dirs = f"{tmp_path}/csv", f"{tmp_path}/parquet"
    assert_rows(
        customers.external_table_etl(spark, source_dir, *output_dirs, "test_in_place"),
        expected,
    )
    assert_rows(
        customers.clean_and_export_table(
            spark.read.csv(source_dir), *output_dirs, "Spending_Score"
        ),
        expected,
    )
    lines = [
        line
        for file in sorted((tmp_path / "csv").glob("*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]
    assert lines == ["0,f,4 2,3.70,9", "7,F,NaN,-01,100", "7,F,NaN,-01,100"]


def test_drop_lines(spark, tmp_path):
    files = {
        "a/1.txt": "Test\r\nlatest\n\nkept\r\r\ntesting",
        "2.txt": "test\n",
        "3.txt": "no end",
    }
    text_files.drop_lines(file_table(spark, files), "test", f"{tmp_path}/out")
    assert tree_contents(tmp_path / "out") == {
        "a/1.txt": b"Test\r\n\nkept\r\r\n",
        "2.txt": b"",
        "3.txt": b"no end",
    }


def reply(stdout: str) -> bytes:
    return json.dumps({"stdout": base64.b64encode(stdout.encode()).decode()}).encode()
