"""Test built-in queries with no SQL equivalent against Python references on the same tables."""

import csv
import io
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from quayside.plans import files, monitoring, search, streams, tabular, teams
from quayside.search.morphemes import INDEXED_TAGS
from tests.support import assert_rows, load, collect_tuples

HEADER = ["CustomerID", "Gender", "Age", "Annual Income (k$)", "Spending Score (1-100)"]
NOUNS = {"담요", "베개", "바구니", "빗자루", "치약", "우산", "양말", "상자"}


def texts(data_dir, prefix, suffix=""):
    """Map each matching file path to its decoded text, or to None if decoding fails."""
    text_by_path = {}
    for file in load(data_dir, "stored_files"):
        if file["file_path"].startswith(prefix) and file["file_path"].endswith(suffix):
            try:
                text_by_path[file["file_path"]] = file["file_bytes"].decode(
                    file["text_encoding"] or "utf-8"
                )
            except UnicodeError:
                text_by_path[file["file_path"]] = None
    return text_by_path


def header_and_records(text):
    header, *records = [
        *filter(None, csv.reader(io.StringIO(text or "", newline="")))
    ] or [[]]
    return header, [pad_cells(record, len(header)) for record in records]


def pad_cells(cells, width):
    return [cell or None for cell in (cells + [""] * width)[:width]]


def parse_backslash_records(text):
    """Parse backslash-escaped CSV character by character, yielding each record."""
    cells = []
    cell = ""
    in_quotes = False
    was_quoted = False
    chars = iter(text if text.endswith("\n") else text + "\n")
    for char in chars:
        if in_quotes and char == "\\":
            next_char = next(chars)
            cell += next_char if next_char in '"\\' else char + next_char
        elif in_quotes:
            in_quotes = char != '"'
            cell += char * in_quotes
        elif char == '"' and not cell.strip():
            cell, in_quotes, was_quoted = "", True, True
        elif char in ",\n":
            is_empty_line = (
                char == "\n" and not cells and not was_quoted and cell in ("", "\r")
            )
            cells.append(cell if was_quoted else cell.strip(" \t\r\v\f"))
            cell, was_quoted = "", False
            if char == "\n":
                if not is_empty_line:
                    yield cells
                cells = []
        elif not was_quoted:
            cell += char


def crawled_cells(data_dir):
    values_by_column = defaultdict(list)
    days_by_column = defaultdict(set)
    for path, text in texts(data_dir, "live/crawl/", ".csv").items():
        _, _, table, day, _ = path.split("/")
        header, records = header_and_records(text)
        for index, name in enumerate(header):
            values_by_column[table, name] += filter(
                None, (record[index] for record in records)
            )
            days_by_column[table, name].add(day)
    return values_by_column, days_by_column


def load_posts(data_dir):
    def get_typed_value(value, expected_type):
        return value if type(value) is expected_type else None

    for path, text in texts(data_dir, "live/posts/").items():
        try:
            parsed = json.loads(text)
        except (TypeError, ValueError):
            continue
        if type(parsed) is list and all(type(post) is dict for post in parsed):
            for position, post in enumerate(parsed, 1):
                field_types = {
                    "author": str,
                    "message": str,
                    "likes": int,
                    "topics": list,
                }
                yield path, position, *(
                    get_typed_value(post.get(name), field_type)
                    for name, field_type in field_types.items()
                )


def without_ids(df):
    rows = collect_tuples(df)
    assert len({row[0] for row in rows if row[0]}) == len(rows)
    return [row[1:] for row in rows]


def test_merge_csv_folders(spark, data_dir):
    parsed = map(header_and_records, texts(data_dir, "live/merge/", ".csv").values())
    expected = [
        record for header, records in parsed if header == HEADER for record in records
    ]
    assert_rows(files.merge_csv_folders(spark, data_dir), expected)


def test_read_csv_dialect(spark, data_dir):
    expected = [
        (path, *pad_cells(record, 5))
        for path, text in texts(data_dir, "live/dialect/").items()
        for record in list(parse_backslash_records(text))[1:]
    ]
    assert_rows(files.read_csv_dialect(spark, data_dir), expected)


def test_crawl_tables(spark, data_dir):
    def infer_column_type(values):
        if values and all(
            re.fullmatch("-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values
        ):
            return "bigint"
        is_decimal = values and all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values
        )
        return "double" if is_decimal else "string"

    values_by_column, days_by_column = crawled_cells(data_dir)
    expected = [
        (*key, infer_column_type(values), len(values), len(days_by_column[key]))
        for key, values in values_by_column.items()
    ]
    assert_rows(files.crawl_tables(spark, data_dir), expected)
    for table, column, data_type, count, _ in expected:
        registered_df = spark.table(f"crawled_{table}").select(f"`{column}`")
        assert (registered_df.dtypes[0][1], registered_df.dropna().count()) == (
            data_type,
            count,
        )


def test_coerce_digits(spark, data_dir):
    expected = []
    for key, values in crawled_cells(data_dir)[0].items():
        cleaned = [*filter(None, (value.strip().replace("\r", "") for value in values))]
        integers = [
            int(v) for v in cleaned if re.fullmatch("[0-9]+", v) and int(v) < 2**63
        ]
        is_integer = 0 < len(integers) == len(cleaned)
        bounds = (min(integers), max(integers)) if is_integer else (None, None)
        expected.append(
            (*key, len(integers), len(cleaned) - len(integers), is_integer, *bounds)
        )
    assert_rows(files.coerce_digits(spark, data_dir), expected)


def test_read_encoded(spark, data_dir):
    assert_rows(
        files.read_encoded(spark, data_dir), texts(data_dir, "live/chats/").items()
    )


def test_read_json_array(spark, data_dir):
    assert_rows(files.read_json_array(spark, data_dir), load_posts(data_dir))


@pytest.mark.parametrize(
    ("query", "source", "kept_share"),
    [
        (search.analyze_morphemes, "products", 0.999),
        (search.analyze_seller_names, "seller_products", 0.7),
    ],
)
def test_morpheme_analysis(spark, data_dir, query, source, kept_share):
    names = {row["doc_id"]: row["product_name"] or "" for row in load(data_dir, source)}
    actual = collect_tuples(query(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(names)
    for doc_id, morphemes, tags in actual:
        assert len(morphemes) == len(tags) and set(tags) <= set(INDEXED_TAGS)
        normalized_name = unicodedata.normalize("NFC", names[doc_id])
        assert NOUNS & set(normalized_name.split()) <= set(morphemes)
        assert re.search(".*".join(morphemes), normalized_name, re.DOTALL)
        assert [m for m, tag in zip(morphemes, tags) if tag == "SN"] == re.findall(
            "[0-9]+", names[doc_id]
        )
    input_text = unicodedata.normalize("NFC", "".join(names.values()))
    retained_text = "".join(
        morpheme for _, morphemes, _ in actual for morpheme in morphemes
    )
    assert len(re.findall("[가-힣]", retained_text)) >= kept_share * len(
        re.findall("[가-힣]", input_text)
    )


def test_approx_distinct_searchers(spark, data_dir):
    entries_by_period = defaultdict(list)
    for entry in load(data_dir, "search_log"):
        for period in ("all", entry["logged_at"].date().isoformat()):
            entries_by_period[period].append(entry)
    actual = collect_tuples(search.approx_distinct_searchers(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(entries_by_period)
    for period, count, *estimates in actual:
        exact_counts = [
            len({e[name] for e in entries_by_period[period]} - {None})
            for name in ("user_name", "product_name")
        ]
        assert count == len(entries_by_period[period])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_frequent_words(spark, data_dir):
    values = [
        m["msg_value"] or ""
        for m in load(data_dir, "topic_messages")
        if m["topic"] == "mytest.todo"
    ]
    exact_counts = Counter(re.findall("[a-z0-9_]+", " ".join(values).lower()))
    actual = collect_tuples(streams.approx_frequent_words(spark, data_dir))
    assert {
        word for word, n in exact_counts.items() if n >= 0.005 * exact_counts.total()
    } <= {row[0] for row in actual}
    for word, estimate, total in actual:
        assert total == exact_counts.total() and exact_counts[word] >= 0.004 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_metric_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for point in load(data_dir, "metric_points"):
        if point["metric_value"] is not None and math.isfinite(point["metric_value"]):
            hour = point["ts"].replace(minute=0, second=0, microsecond=0)
            groups[point["metric_namespace"], point["metric_name"], hour].append(
                point["metric_value"]
            )
    actual = collect_tuples(monitoring.metric_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for row in actual:
        values, n = sorted(groups[row[:3]]), row[3]
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert (
                estimate
                in values[
                    max(math.floor((quantile - 0.005) * n) - 1, 0) : math.ceil(
                        (quantile + 0.005) * n
                    )
                ]
            )


def test_reminder_pick(spark, data_dir):
    candidates = defaultdict(set)
    for member in load(data_dir, "team_members"):
        if not member["is_exempt"]:
            candidates[member["team"]].add(member["email"])
    actual = collect_tuples(teams.reminder_pick(spark, data_dir))
    assert_rows(
        [row[:2] for row in actual],
        [(team, len(emails)) for team, emails in candidates.items()],
    )
    assert all(email in candidates[team] for team, _, email in actual)


def test_shopper_segments(spark, data_dir):
    expected = []
    for row in load(data_dir, "shopper_rows"):
        cells = [
            (row[name] or "").replace(" ", "")
            for name in ("annual_income", "spending_score")
        ]
        if row["feed"] == "full" and all(
            re.fullmatch("[0-9]{1,3}", cell) for cell in cells
        ):
            expected.append((row["row_no"], *map(int, cells)))
    actual = collect_tuples(tabular.shopper_segments(spark, data_dir))
    assert_rows([row[:3] for row in actual], expected)
    assert_rows(tabular.shopper_segments(spark, data_dir), actual)

    matrix = np.array(actual)
    points = matrix[:, 1:3]
    labels = matrix[:, 3]
    assigned_centroids = matrix[:, 4:]
    cluster_means = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    assert np.allclose(assigned_centroids, cluster_means[labels.astype(int) - 1])
    min_distances = np.linalg.norm(points[:, None] - cluster_means, axis=2).min(axis=1)
    assert np.allclose(
        np.linalg.norm(points - assigned_centroids, axis=1), min_distances
    )

    # Approximate the optimal inertia with the best of many random restarts of Lloyd's algorithm.
    def compute_lloyd_inertia(centroids):
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        return squared_distances.min(axis=1).sum()

    rng = np.random.default_rng(1)
    assert (min_distances**2).sum() <= 1.2 * min(
        compute_lloyd_inertia(rng.choice(points, 5)) for _ in range(60)
    )
