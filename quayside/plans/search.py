"""Text analysis, indexing, search, and reports on the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, sort_array

from quayside.documents.collections import CollectionFamily
from quayside.documents.loading import bulk_documents
from quayside.documents.mapping import ACCOUNTS_MAPPING, PRODUCTS_MAPPING
from quayside.functions import text
from quayside.functions.times import format_date
from quayside.operators import aggregates, filters
from quayside.operators.joins import union_by_name
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.plans import NOW
from quayside.search import (
    index,
    labels,
    lattice,
    morphemes,
    requests,
    search_log,
    trending,
)
from quayside.search.analysis import DictionaryAnalyzer, StandardAnalyzer
from quayside.session import enable_json, new_work_dir
from quayside.sources.files import under
from quayside.sources.tables import literal_table, read_table, table_path
from quayside.streaming.live_ranking import LiveRanking
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import stream_table

PRODUCT_LINK = "https://shop.example/product?prdNo="
MOVIE_LINK = "https://films.example/title/"


def analyze_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize product names using script boundaries and the user dictionary."""
    tokens = _load_analyzer(spark, data_dir).segment("product_name")
    return repartition_for_parallelism(
        _read_products(spark, data_dir), "doc_id"
    ).select("doc_id", tokens.alias("tokens"))


def analyze_morphemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name morphemes indexed by the mapping, with part-of-speech tags."""
    products = _read_products(spark, data_dir)
    analyzer = _load_analyzer(spark, data_dir)
    return morphemes.analyze_morphemes(products, "product_name", analyzer)


def analyze_seller_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract indexed morphemes from free-text seller product names using dictionary costs."""
    seller_products, entries, links = (
        read_table(spark, data_dir, table_name)
        for table_name in ("seller_products", "morpheme_entries", "morpheme_links")
    )
    return lattice.analyze_by_dictionary(
        seller_products, "product_name", entries, links
    )


def replace_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize product names and apply the one-way synonym rules."""
    tokens = _load_analyzer(spark, data_dir).tokens("product_name")
    return repartition_for_parallelism(
        _read_products(spark, data_dir), "doc_id"
    ).select("doc_id", tokens.alias("tokens"))


def expand_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's searchable terms, including equivalent synonyms."""
    analyzer = _load_analyzer(spark, data_dir)
    terms = sort_array(
        array_distinct(analyzer.expand_synonyms(analyzer.tokens("product_name")))
    )
    return repartition_for_parallelism(
        _read_products(spark, data_dir), "doc_id"
    ).select("doc_id", terms.alias("terms"))


def analyze_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each movie's title, plot, actors and directors with the standard analyzer."""
    movies = read_table(spark, data_dir, "movies")
    analyzer = StandardAnalyzer()
    token_columns = [
        index.analyze(movies, field, analyzer).alias(field)
        for field in requests.MOVIE_FIELDS
    ]
    return movies.select("doc_id", *token_columns)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency and total occurrences per movie field and term."""
    movies = read_table(spark, data_dir, "movies")
    postings = index.build_postings(movies, requests.MOVIE_FIELDS, StandardAnalyzer())
    return index.compute_document_frequency(postings).withColumnRenamed(
        "doc_frequency", "doc_count"
    )


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index of product names, and return its postings."""
    return (
        _build_product_catalog(spark, data_dir)
        .index.postings_with_frequency()
        .drop("field_name")
    )


def reindex_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product index with draft synonyms enabled and return the changed postings."""
    products = _read_products(spark, data_dir)
    path = new_work_dir(spark, "product-index")
    old_catalog = requests.index_products(
        products, _load_analyzer(spark, data_dir), path
    )
    new_catalog = requests.index_products(
        products, _load_analyzer(spark, data_dir, with_drafts=True), path
    )
    return index.diff_postings(old_catalog.index, new_catalog.index).drop("field_name")


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most relevant products for each product search request."""
    return requests.product_search(
        _build_product_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten product names per autocomplete query longer than two characters."""
    return requests.suggest_products(
        _build_product_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def movie_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most relevant movies for each movie search, matching on four fields."""
    catalog = requests.index_movies(
        read_table(spark, data_dir, "movies"), new_work_dir(spark, "movie-index")
    )
    return requests.movie_search(catalog, _read_requests(spark, data_dir))


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product searches with no hits, flagging those the draft synonyms would fix."""
    return requests.zero_hit_queries(
        _read_products(spark, data_dir),
        _read_requests(spark, data_dir),
        current=_load_analyzer(spark, data_dir),
        proposed=_load_analyzer(spark, data_dir, with_drafts=True),
    )


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account document for each login request."""
    enable_json(spark)
    files = under(read_table(spark, data_dir, "stored_files"), "live/bulk/accounts/")
    return requests.account_lookup(
        bulk_documents(files, ACCOUNTS_MAPPING), _read_requests(spark, data_dir)
    )


def log_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product search and its top hit to a new search log, and return the entries."""
    log = search_log.open_search_log(spark, new_work_dir(spark, "search-log"))
    search_log.log_searches(
        _build_product_catalog(spark, data_dir), _read_requests(spark, data_dir), log
    )
    return log.read(search_log.DAILY_PREFIX)


def search_to_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new searches into the existing log, then rank each user's trending products."""
    work_dir = new_work_dir(spark, "search-to-trending")
    log = search_log.open_search_log(spark, f"{work_dir}/log")
    log.put(_read_daily_entries(spark, data_dir))
    return search_log.search_to_trending(
        _read_products(spark, data_dir),
        _load_analyzer(spark, data_dir),
        _read_requests(spark, data_dir),
        f"{work_dir}/index",
        log,
        NOW,
    )


def daily_alias_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collections a new reader resolves from the stored alias after each daily rollover."""
    entries = read_table(spark, data_dir, "search_log")
    path = new_work_dir(spark, "daily-log")
    days = entries.select(col("logged_at").cast("date")).distinct()
    snapshots = [
        literal_table(spark, [], "run_day date, index_name string, doc_count bigint")
    ]
    for (day,) in sorted(days.collect()):
        search_log.roll_over(CollectionFamily(spark, path, "request_id"), day, entries)
        doc_counts = CollectionFamily(spark, path).alias_sizes(search_log.ALIAS)
        snapshots.append(
            doc_counts.withColumn("run_day", lit(day.isoformat()).cast("date"))
        )
    return union_by_name(snapshots)


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products by search count over the last three hours."""
    return trending.get_trending_products(_read_daily_entries(spark, data_dir), NOW)


def answer_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's top ten products over the three hours before each ranking request."""
    rank_requests = requests.requests_of_kind(
        _read_requests(spark, data_dir), "rank-list"
    )
    rankings = trending.get_trending_per_request(
        _read_daily_entries(spark, data_dir),
        rank_requests.withColumnRenamed("q", "user_name"),
    )
    return rankings.select("request_id", "trend_rank", "product_name", "search_count")


def trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log and return the latest published top ten products per user."""
    work_dir = new_work_dir(spark, "live-ranking")
    ranking = LiveRanking(spark, work_dir)
    entries = search_log.filter_daily_entries(
        stream_table(spark, table_path(data_dir, "search_log"))
    )
    ranking.follow(entries, StreamRun(f"{work_dir}/checkpoint"))
    return ranking.read()


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent users, product names and product numbers in the search log."""
    entries = read_table(spark, data_dir, "search_log")
    return aggregates.top_terms(entries, ["user_name", "product_name", "prd_no"])


def approx_distinct_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts in the search log, per day and overall."""
    entries = read_table(spark, data_dir, "search_log").withColumn(
        "period_name", format_date("logged_at")
    )
    estimate_columns = {
        "user_estimate": "user_name",
        "product_estimate": "product_name",
    }
    counts = aggregates.approx_distinct_with_total(
        entries, "period_name", estimate_columns
    )
    return counts.withColumnRenamed("row_count", "search_count")


def guest_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search log entries for unauthenticated (guest) users."""
    return filters.term_filter(
        read_table(spark, data_dir, "search_log"), "user_name", "guest"
    )


def recent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search log entries from the last three hours."""
    return filters.time_range(
        read_table(spark, data_dir, "search_log"), "logged_at", NOW, trending.LOOKBACK
    )


def split_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product search request into its query text and user name."""
    searches = requests.requests_of_kind(_read_requests(spark, data_dir), "search")
    parts = text.split_request("q")
    return searches.select(
        "request_id",
        parts["words"].alias("search_word"),
        parts["user"].alias("user_name"),
    )


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's log timestamp, daily collection, expiry date and file timestamp."""
    request_times = (
        _read_requests(spark, data_dir).select("request_id", "requested_at").distinct()
    )
    return request_times.select("request_id", *search_log.time_labels("requested_at"))


def result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link, caption and initial letter displayed for each product and movie."""
    labels_by_index = {
        PRODUCTS_MAPPING.index_name: labels.build_product_labels(
            _read_products(spark, data_dir), PRODUCT_LINK
        ),
        "movies": labels.build_movie_labels(
            read_table(spark, data_dir, "movies"), MOVIE_LINK
        ),
    }
    return union_by_name(
        df.select(lit(name).alias("index_name"), "*")
        for name, df in labels_by_index.items()
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _read_daily_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_log.filter_daily_entries(read_table(spark, data_dir, "search_log"))


def _load_analyzer(
    spark: SparkSession, data_dir: str, with_drafts: bool = False
) -> DictionaryAnalyzer:
    return DictionaryAnalyzer.from_rules(
        read_table(spark, data_dir, "analyzer_rules"), with_drafts
    )


def _build_product_catalog(spark: SparkSession, data_dir: str) -> requests.Catalog:
    path = new_work_dir(spark, "product-index")
    return requests.index_products(
        _read_products(spark, data_dir), _load_analyzer(spark, data_dir), path
    )
