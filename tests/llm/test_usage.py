"""Test that the examples in the package README work as documented."""

import re
from pathlib import Path

import quayside.llm
from quayside.sources.tables import read_table

README = Path(quayside.llm.__file__).with_name("README.md")


def test_readme_examples(spark, smallest_tables, tmp_path):
    docs = read_table(spark, smallest_tables, "documents")
    namespace = {
        "spark": spark,
        "data_dir": smallest_tables,
        "docs": docs,
        "root": str(tmp_path),
    }
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert (
        spark.read.parquet(f"{tmp_path}/train").select("shard").distinct().count() == 3
    )
    assert (
        namespace["cleaned"].columns == docs.columns
        and not namespace["cleaned"].isEmpty()
    )
