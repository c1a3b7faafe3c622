"""Brute-force Python reference implementations of the corpus operators on ``(doc_id, text)`` pairs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def dedup_lines(docs, indexed_docs, min_length=20, min_docs=3):
    def split_keyed_lines(text):
        return [
            (lower(line).strip(" \t\n\v\f\r"), line)
            for line in (text or "").split("\n")
        ]

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in indexed_docs:
        for key, _ in split_keyed_lines(text):
            doc_ids_by_key[key].add(doc_id)
    for doc_id, text in docs:
        lines = split_keyed_lines(text)
        retained_lines = [
            line
            for key, line in lines
            if len(key) < min_length
            or len(doc_ids_by_key[key]) < min_docs
            or doc_id == max(doc_ids_by_key[key])
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def remove_repeated_spans(docs, ngram_size):
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for ngram in ngrams(split_words(text), ngram_size):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in docs:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + ngram_size))
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(words), len(removed_indices)


def backoff_scores(docs, training_docs, order, own):
    counts = Counter()
    for _, text in training_docs:
        words = split_words(lower(text))
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(ngrams(words, n))
    for doc_id, text in docs:
        words = split_words(lower(text))
        score = 0.0
        backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while len(ngram) > 1 and counts[ngram] <= own:
                ngram = ngram[1:]
                backoffs = backoffs + 1
                score = score + math.log10(0.4)
            score += math.log10(
                max(counts[ngram] - own, 1) / max(counts[ngram[:-1]] - own, 1)
            )
        yield doc_id, len(words), backoffs, score, score / len(words) if words else None


def kneser_ney(texts, order, min_count):
    """Fit a modified Kneser-Ney model and return a function that computes P(word | context)."""
    counts = {order: Counter()}
    for text in texts:
        counts[order].update(ngrams([None] * (order - 1) + split_words(text), order))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts[n] = {
            k: k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        }
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def compute_probability(word, context):
        probability = 1 / (len(counts[1]) + 1)
        history = [None] * order + list(context)
        for n in range(1, order + 1):
            if next_word_counts := counts_by_context.get(
                tuple(history[len(history) - n + 1 :])
            ):
                discounted_counts = {
                    next_word: count - discounts[n][min(count, 3)]
                    for next_word, count in next_word_counts.items()
                    if n == 1 or count >= min_count
                }
                total = sum(next_word_counts.values())
                probability = (
                    discounted_counts.get(word, 0)
                    + (total - sum(discounted_counts.values())) * probability
                ) / total
        return probability

    return compute_probability


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    starts = [
        start
        for start, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    repeated_indices = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def fingerprint(text):
    words = split_words(lower(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def least_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def simhash_groups(docs, max_distance=2):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    component_ids = least_reachable(fingerprints, edges)
    return [
        (doc_id, simhash, component_ids[doc_id])
        for doc_id, simhash in fingerprints.items()
    ]


def base_licenses(text):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (start, label)
        for phrase, label in label_by_phrase.items()
        for start, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(sorted(labels))


def match_url_rule(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, None))[2:]
