"""Suggest coordinates for listings without a location by fuzzy matching against geocoded addresses.

Similarity is the Jaccard index of the addresses' significant tokens. The search runs on distinct token
sets, so an address shared by many listings is compared once.

The first pass is approximate. An address's signatures are its first k tokens under many random
permutations of the vocabulary: a bottom-k MinHash, for several k. Each signature bucket keeps a few of its
shortest geocoded addresses as candidates, and the best candidate gives a lower bound on the similarity.

The second pass uses prefix filtering to find every geocoded address above that bound. With tokens sorted
rarest first, two addresses that share `needed` tokens have their first k common tokens among the first
`size - needed + k` of each, so all k-token combinations from those prefixes serve as join keys. A tight
bound shortens the prefixes, avoiding pairwise comparison of the many equally similar addresses on a street.
"""

from pyspark.sql import DataFrame

from doorstep.functions.places import tokenize_address
from doorstep.functions.sql import pushdown_barrier, double, exprs
from doorstep.scaling.joins import lookup
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.skew import repartition_small_scan
from doorstep.scaling.staging import Sized, stage

# Signature lengths in tokens, and the number of geocoded candidates kept per signature in the first pass.
SIGNATURE_SIZES = (1, 2, 3, 4, 6, 9, 14, 24)
CANDIDATES_PER_SIGNATURE = 3

# Join keys use as many tokens as fit this many combinations per prefix, and at least one. Does not affect results.
_KEYS_PER_PREFIX = 128


def fuzzy_address_matches(
    listings: DataFrame, min_similarity: float = 0.6, orders: int = 40
) -> DataFrame:
    """Return (id, match_id, similarity, lon, lat) for listings without a location that match a geocoded listing.

    Each match has the highest similarity available, and at least `min_similarity`. `orders` is the number of
    MinHash permutations; more of them improve the first pass and reduce the search space of the second.
    """
    tokenized = (
        listings.selectExpr(
            "id",
            "location",
            pushdown_barrier(f"{tokenize_address('address_raw')} AS tokens"),
        )
        .filter("size(tokens) > 0")
        .selectExpr(
            "id",
            "location",
            "sort_array(transform(tokens, token -> xxhash64(token))) AS words",
        )
        .selectExpr("*", "xxhash64(words) AS address")
    )
    representative_expr = (
        "min(struct(id, location)) FILTER (WHERE location IS NOT NULL) AS home"
    )
    addresses = stage(
        tokenized.groupBy("address", "words").agg(
            *exprs(representative_expr, "any(location IS NULL) AS wanted")
        )
    )
    queries, geocoded = (
        addresses.frame.filter(condition)
        for condition in ("wanted", "home IS NOT NULL")
    )

    geocoded_signatures = _build_signatures(geocoded, min_similarity, orders)
    signature_index = top_n_per_group(
        geocoded_signatures,
        ["signature"],
        "size, xxhash64(signature, address)",
        CANDIDATES_PER_SIGNATURE,
    )
    candidates = (
        _build_signatures(queries, min_similarity, orders)
        .join(
            stage(signature_index.selectExpr("signature", "address AS other")).hinted,
            "signature",
        )
        .select("address", "other")
        .distinct()
    )
    approx_matches = stage(
        _select_best_matches(_verify_candidates(candidates, addresses, min_similarity))
    )
    prefix_matches = _verify_candidates(
        _generate_candidate_pairs(addresses, approx_matches, min_similarity),
        addresses,
        min_similarity,
    )
    best_matches = _select_best_matches(
        approx_matches.frame.unionByName(prefix_matches)
    )
    return lookup(
        tokenized.filter("location IS NULL"),
        stage(best_matches),
        ["address"],
        ["id"],
        "inner",
    ).selectExpr(
        "id", "best.home.id AS match_id", "best.similarity", "best.home.location.*"
    )


def _verify_candidates(
    candidates: DataFrame, addresses: Sized, min_similarity: float
) -> DataFrame:
    """Return (address, best) for each (address, other) pair meeting `min_similarity`. Better matches sort first by `best`."""
    queries = addresses.frame.filter("wanted").select("address", "words")
    geocoded = addresses.frame.filter("home IS NOT NULL").selectExpr(
        "address AS other", "words AS other_words", "home"
    )
    return (
        candidates.join(addresses.narrowed(queries).hinted, "address")
        .join(addresses.narrowed(geocoded).hinted, "other")
        .selectExpr(
            "*", pushdown_barrier("size(array_intersect(words, other_words)) AS shared")
        )
        .selectExpr(
            "*", "shared / (size(words) + size(other_words) - shared) AS similarity"
        )
        .filter(f"similarity >= {double(min_similarity)}")
        .selectExpr("address", "struct(-similarity AS rank, home, similarity) AS best")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("address").agg(*exprs("min(best) AS best"))


def _generate_candidate_pairs(
    addresses: Sized, approx_matches: Sized, min_similarity: float
) -> DataFrame:
    """Return a superset of the (address, other) pairs that meet `min_similarity` and improve on the approximate match."""
    sorted_tokens = stage(_sort_tokens_by_frequency(addresses.frame)).frame
    geocoded = sorted_tokens.filter("located").selectExpr(
        "address", "words", "size(words) AS other_size"
    )
    token_set_sizes = ", ".join(
        str(size)
        for (size,) in sorted(geocoded.select("other_size").distinct().collect())
    )

    similarity = "shared / (size(words) + other_size - shared)"
    is_better_match = f"{similarity} >= {double(min_similarity)} AND {similarity} > coalesce(best.similarity, 0)"
    min_overlap = f"get(filter(sequence(1, least(size(words), other_size)), shared -> {is_better_match}), 0) AS needed"
    max_skips = "greatest(size(words), other_size) - needed"
    num_combinations = f"so_far.choices * ({max_skips} + k) / k"
    tokens_per_key = f"""aggregate(sequence(1, needed), named_struct('words', 1, 'choices', 1D), (so_far, k) ->
        named_struct('words', if({num_combinations} <= {_KEYS_PER_PREFIX}, k, so_far.words), 'choices', {num_combinations})).words"""
    queries = stage(
        sorted_tokens.filter("wanted")
        .join(approx_matches.hinted, "address", "left")
        .selectExpr(
            "*", f"explode(cast(array({token_set_sizes}) AS array<int>)) AS other_size"
        )
        .selectExpr("address", "words", "other_size", pushdown_barrier(min_overlap))
        .filter("needed IS NOT NULL")
        .selectExpr("*", f"{tokens_per_key} AS key_words")
    ).frame
    key_specs = stage(
        queries.groupBy("other_size", "key_words").agg(*exprs("min(needed) AS needed"))
    )
    geocoded_keys = _build_prefix_keys(
        geocoded.join(key_specs.hinted, "other_size")
    ).withColumnRenamed("address", "other")
    # Force a sort-merge join: Spark's size estimates ignore the key fan-out per address and could trigger a broadcast.
    return (
        _build_prefix_keys(queries)
        .join(geocoded_keys.hint("merge"), "key")
        .select("address", "other")
        .distinct()
    )


def _sort_tokens_by_frequency(addresses: DataFrame) -> DataFrame:
    """Return (address, wanted, located, words), with tokens in a global order of ascending document frequency."""
    address_tokens = addresses.selectExpr(
        "address", "wanted", "home IS NOT NULL AS located", "explode(words) AS word"
    )
    token_counts = stage(address_tokens.groupBy("word").agg(*exprs("count(*) AS uses")))
    return (
        lookup(address_tokens, token_counts, ["word"], ["address"], "inner")
        .groupBy("address", "wanted", "located")
        .agg(*exprs("sort_array(collect_list(struct(uses, word))).word AS words"))
    )


def _build_prefix_keys(addresses: DataFrame) -> DataFrame:
    """Return (address, key) for each combination of `key_words` tokens that skips at most `size(words) - needed` tokens."""
    extended_combinations = """transform(sequence(choice.skipped, size(words) - needed),
        skipped -> named_struct('skipped', skipped, 'key', xxhash64(choice.key, words[taken + skipped])))"""
    keys = f"""aggregate(sequence(0, key_words - 1), array(named_struct('skipped', 0, 'key', xxhash64(other_size))),
        (choices, taken) -> flatten(transform(choices, choice -> {extended_combinations}))).key"""
    return repartition_small_scan(addresses, "address").selectExpr(
        "address", f"explode({keys}) AS key"
    )


def _build_signatures(
    addresses: DataFrame, min_similarity: float, orders: int
) -> DataFrame:
    """Return MinHash signatures as (address, size, signature), always including the hash of the full token set.

    Signatures of fewer than three tokens are only generated for addresses short enough to match on that few.
    """
    length_filter = f"k -> k < size(words) AND (k >= 3 OR k / size(words) >= {double(min_similarity)})"
    lengths = f"filter(array({', '.join(map(str, SIGNATURE_SIZES))}), {length_filter})"
    permutations = f"""transform(if(size(lengths) > 0, sequence(1, {orders}), array()),
        order -> sort_array(transform(words, word -> struct(xxhash64(word, order) AS draw, word AS word))).word)"""
    bottom_k_hashes = "flatten(transform(shuffled, lead -> transform(lengths, k -> xxhash64(sort_array(slice(lead, 1, k))))))"
    signature = (
        f"explode_outer(array_union({bottom_k_hashes}, array(address))) AS signature"
    )
    return (
        repartition_small_scan(addresses, "address")
        .selectExpr("address", "words", f"{lengths} AS lengths")
        .selectExpr("*", f"{permutations} AS shuffled")
        .selectExpr("address", "size(words) AS size", signature)
    )
