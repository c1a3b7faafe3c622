"""Tests that the README examples work as documented."""

import re
from pathlib import Path
from quayside.sources.tables import read_table, table_path
from tests.support import assert_rows, make_tree

README = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_examples(spark, smallest_tables, tmp_path):
    extract_csv = "CustomerID,Gender,Spending Score (1-100)\n1,F,3.7\n"
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "products": read_table(spark, smallest_tables, "products"),
        "requests": read_table(spark, smallest_tables, "search_requests"),
        "source": table_path(smallest_tables, "topic_messages"),
        "extracts": make_tree(
            tmp_path / "extracts", {"a.csv": extract_csv, "b.tmp": "unfinished"}
        ),
    }
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert not namespace["hits"].isEmpty() and not namespace["current"].isEmpty()
    assert_rows(namespace["customers"], [(1, "F", 3)])
