"""Exact BM25 top-k retrieval for a batch of search requests.

Joining requests to postings on the term would pair every request containing a common word with
every document containing it. Requests with the same tokens are therefore deduplicated into one
*query*, which is scored once. Three more exact optimizations apply to every query at any scale:

* *Prefix sharing.* Sort a query's terms by descending document frequency, t1 to tn. A document
  whose rarest query term is tj scores the same for the query as for t1..tj, and adding terms never
  lowers another document's score. The query's top k are therefore among the top k of each prefix
  t1..tj over the documents containing tj. Queries share prefixes, so a common term's posting list
  is scanned once, and otherwise only probed for documents matched by rarer terms.
  A document containing tj and no earlier term can only qualify if it is in the top k for tj alone.
  That ranking is computed once, so a multi-term prefix keeps only documents matched by a probe.
* *Pruning*, as in MaxScore (Turtle and Flood, 1995). A single term's kth best score is a lower
  bound for the top k, so any prefix whose upper bound is below it is skipped.
* *Sharding.* Long posting lists are sharded by document to spread hot terms across tasks.

Most terms, postings and documents that no query needs are filtered out at scan time.

BM25 follows Robertson and Zaragoza (2009), with a non-negative inverse document frequency (IDF).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_repeat,
    base64,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    log,
    pmod,
    rint,
    row_number,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.functions.columns import ColumnOrName, map_lookup
from quayside.operators.joins import key_bucket, prefilter, skew_safe_join
from quayside.operators.ranking import top_k_per_group
from quayside.search.index import FIELD_TERM_KEYS, SearchIndex
from quayside.session import materialize

K1 = 1.2
B = 0.75
# Round scores for ranking so that floating-point summation order cannot affect tie-breaking.
RANKING_DECIMALS = 6
POSTINGS_PER_SHARD = 10_000

_SHARD_KEYS = [*FIELD_TERM_KEYS, "shard"]


def search(
    index: SearchIndex,
    requests: DataFrame,
    text: ColumnOrName,
    k: int,
    doc_metadata: DataFrame | None = None,
    postings_per_shard: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return each request with its top ``k`` hits as ``hit_rank``, ``doc_id`` and ``score``.

    A document matches if any token does, and repeated tokens count each time. Its score is that of
    its best field, with ties broken by ascending ``doc_id``. Requests with no hits produce no rows.
    ``doc_metadata`` provides extra columns keyed by ``doc_id``, joined once per query and hit.
    """
    tokens = sort_array(index.analyzer.tokens(text))
    keyed_requests = requests.withColumn("_tokens", tokens).withColumn(
        "query", _key(col("_tokens"))
    )
    keyed_requests = materialize(keyed_requests, "queries")
    scores = _Scorer(index, k, postings_per_shard).score(
        _count_query_terms(keyed_requests)
    )
    hits = _get_top_hits(scores, "query", k).select(
        "query", "hit_rank", "doc_id", "score"
    )
    if doc_metadata is not None:
        hits = materialize(hits, "hits")
        hits = skew_safe_join(
            hits, prefilter(doc_metadata, hits, ["doc_id"]), ["doc_id"]
        )
    return skew_safe_join(keyed_requests.drop("_tokens"), hits, ["query"]).drop("query")


def _count_query_terms(keyed_requests: DataFrame) -> DataFrame:
    """Return ``query, term, repeats`` rows for each distinct query."""
    tokens = col("_tokens")

    def count_term(term: Column) -> Column:
        query_tf = size(tokens) - size(array_remove(tokens, term))
        return struct(term.alias("term"), query_tf.alias("repeats"))

    queries = keyed_requests.select("query", tokens).distinct()
    return queries.select(
        "query", inline(transform(array_distinct(tokens), count_term))
    )


@dataclass(frozen=True)
class _Scorer:
    index: SearchIndex
    k: int
    postings_per_shard: int

    def score(self, query_terms: DataFrame) -> DataFrame:
        """Return ``query, doc_id, score`` candidates, with exact scores for each query's top k."""
        prefixes = materialize(self._promising_prefixes(query_terms), "prefixes")
        prefix_hits = self._score_prefixes(prefixes.drop("query"))
        candidates = skew_safe_join(
            prefixes.select("query", "prefix"), prefix_hits, ["prefix"]
        )
        return _get_max_scores(candidates, "query")

    def _promising_prefixes(self, query_terms: DataFrame) -> DataFrame:
        """Return the prefixes whose score upper bound can reach the query's top ``k``.

        Each row has the prefix's last term and its ``earlier`` terms. ``last`` is the key of the
        single-term prefix for that last term.
        """
        prefix_window = Window.partitionBy("query", "field_name").orderBy(
            desc("doc_frequency"), "term"
        )
        preceding_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        query_tf = col("repeats")
        columns = {
            "assured": F.max(query_tf * col("kth_weight")).over(
                Window.partitionBy("query")
            ),
            "attainable": F.sum(query_tf * col("best_weight")).over(prefix_window),
            "earlier": collect_list(struct("term", "doc_frequency", query_tf)).over(
                preceding_window
            ),
        }
        multi_term_key = when(size("earlier") > 0, _key(struct("last", "earlier")))
        bounds = prefilter(self._weight_bounds(), query_terms, ["term"])
        return (
            skew_safe_join(query_terms, bounds, ["term"])
            .repartition("query")
            .withColumns(columns)
            .filter(col("attainable") >= col("assured") - 2 * 10**-RANKING_DECIMALS)
            .withColumn("last", _key(struct(*FIELD_TERM_KEYS, query_tf)))
            .withColumn("prefix", coalesce(multi_term_key, "last"))
            .select(
                "query",
                "prefix",
                "last",
                "earlier",
                *FIELD_TERM_KEYS,
                "doc_frequency",
                query_tf,
            )
        )

    def _weight_bounds(self) -> DataFrame:
        """Compute each term's ``best_weight`` and ``kth_weight`` (0 if it has under k postings)."""

        def expand_weights(impact: Column) -> Column:
            weight = self._weight(impact["term_count"], impact["doc_length"])
            return array_repeat(
                weight, least(impact["doc_count"], lit(self.k)).cast("int")
            )

        weights = sort_array(flatten(transform("impacts", expand_weights)), asc=False)
        return self.index.term_impacts.withColumn("weights", weights).select(
            *FIELD_TERM_KEYS,
            "doc_frequency",
            get("weights", 0).alias("best_weight"),
            zeroifnull(get("weights", self.k - 1)).alias("kth_weight"),
        )

    def _score_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Return each prefix's top ``k`` among the documents containing its last term.

        If several documents with the same ID contain that term, each adds their combined score.
        """
        last_terms = prefixes.withColumn("prefix", col("last")).drop("last", "earlier")
        term_hits = materialize(
            _get_top_hits(self._score_alone(last_terms), "prefix", self.k), "term-hits"
        )

        multi_term_prefixes = prefixes.filter(size("earlier") > 0)
        last_term_hits = prefilter(
            term_hits.withColumnRenamed("prefix", "last"), multi_term_prefixes, ["last"]
        )
        reused_hits = skew_safe_join(
            multi_term_prefixes.select("prefix", "last").distinct(),
            last_term_hits,
            ["last"],
        )
        multi_term_scores = self._score_together(multi_term_prefixes.drop("last"))
        candidates = _get_top_hits(multi_term_scores, "prefix", self.k).unionByName(
            reused_hits.drop("last")
        )
        return term_hits.unionByName(
            _get_top_hits(_get_max_scores(candidates, "prefix"), "prefix", self.k)
        )

    def _score_alone(self, prefixes: DataFrame) -> DataFrame:
        """Score single-term prefixes directly from their postings."""
        # A window shares the join's sort, whereas an aggregation would buffer the rows again.
        doc_window = Window.partitionBy(*_SHARD_KEYS, "doc_id").orderBy("doc_length")
        unbounded_window = doc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        saturation = self._saturation(col("term_count"), col("doc_length"))
        columns = {
            "copy": row_number().over(doc_window),
            "saturation": count("*").over(unbounded_window)
            * F.sum(saturation).over(unbounded_window),
        }
        deduplicated_postings = (
            self._sharded_postings(prefixes)
            .filter(col("doc_id").isNotNull())
            .repartition(*_SHARD_KEYS)
            .withColumns(columns)
            .filter(col("copy") == 1)
        )
        score = (col("repeats") * (self._rarity() * col("saturation"))).alias("score")
        return self._sharded_join(prefixes, deduplicated_postings).select(
            "prefix", "doc_id", score
        )

    def _score_together(self, prefixes: DataFrame) -> DataFrame:
        """Score each prefix against documents containing both its last term and an earlier term."""
        weight = col("repeats") * self._weight(col("term_count"), col("doc_length"))
        last_term_cols = {"last_length": col("doc_length"), "last_weight": weight}
        last_term_score = aggregate(
            "lasts.last_weight", lit(0.0), lambda acc, x: acc + x
        )
        score = (col("of_earlier") + size("lasts") * last_term_score).alias("score")
        probe_terms = prefixes.select("field_name", inline("earlier"))
        return (
            self._sharded_join(prefixes, self._sharded_postings(prefixes))
            .withColumns(last_term_cols)
            .select(
                "prefix", "field_name", "doc_id", *last_term_cols, inline("earlier")
            )
            .join(
                prefilter(self.index.postings, probe_terms, FIELD_TERM_KEYS),
                [*FIELD_TERM_KEYS, "doc_id"],
            )
            .groupBy("prefix", "doc_id")
            .agg(
                F.sum(weight).alias("of_earlier"),
                collect_set(struct(*last_term_cols)).alias("lasts"),
            )
            .select("prefix", "doc_id", score)
        )

    def _sharded_postings(self, terms: DataFrame) -> DataFrame:
        """Prefilter the postings by ``terms`` and assign each one a ``shard``."""
        postings = self._with_shards(
            prefilter(self.index.postings, terms, FIELD_TERM_KEYS)
        )
        return postings.withColumn("shard", pmod(xxhash64("doc_id"), "shards"))

    def _sharded_join(self, terms: DataFrame, postings: DataFrame) -> DataFrame:
        """Replicate each distinct row of ``terms`` across its shards and join to ``postings``."""
        shard_ids = explode(sequence(lit(0), col("shards") - 1))
        replicated_terms = self._with_shards(terms.distinct()).withColumn(
            "shard", shard_ids
        )
        return replicated_terms.join(postings, _SHARD_KEYS)

    def _with_shards(self, df: DataFrame) -> DataFrame:
        """Add a ``shards`` column with the shard count of each term's posting list.

        Terms in a hash bucket share a shard count, bounding the broadcast size for any vocabulary.
        """
        bucket = key_bucket(*FIELD_TERM_KEYS)
        shard_counts = (
            self.index.terms.filter(col("doc_frequency") > self.postings_per_shard)
            .groupBy(bucket.alias("bucket"))
            .agg(ceil(F.max("doc_frequency") / self.postings_per_shard).alias("shards"))
        )
        joined_df = df.join(broadcast(shard_counts), bucket == col("bucket"), "left")
        return joined_df.drop("bucket").fillna({"shards": 1})

    def _weight(self, term_count: Column, doc_length: Column) -> Column:
        """Compute one query term's BM25 contribution to a document's score in one field."""
        return self._rarity() * self._saturation(term_count, doc_length)

    def _rarity(self) -> Column:
        doc_frequency = col("doc_frequency")
        doc_count = map_lookup("field_name", self.index.doc_counts)
        return log(1 + (doc_count - doc_frequency + 0.5) / (doc_frequency + 0.5))

    def _saturation(self, term_count: Column, doc_length: Column) -> Column:
        relative_length = doc_length / map_lookup("field_name", self.index.mean_lengths)
        return term_count * (K1 + 1) / (term_count + K1 * (1 - B + B * relative_length))


def _key(value: Column) -> Column:
    """Hash a value to a short, fixed-length string key. Strings sort faster than binary."""
    return base64(unhex(sha1(to_json(value))))


def _get_max_scores(scores: DataFrame, group_col: str) -> DataFrame:
    return (
        scores.repartition(group_col)
        .groupBy(group_col, "doc_id")
        .agg(F.max("score").alias("score"))
    )


def _get_top_hits(scores: DataFrame, group_col: str, k: int) -> DataFrame:
    order_by = [rint(col("score") * 10**RANKING_DECIMALS).desc(), "doc_id"]
    return top_k_per_group(scores, [group_col], order_by, k, "hit_rank")
