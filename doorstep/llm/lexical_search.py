"""Batch BM25 search that reuses partial scores across query items.

An item's score is a sum over its terms, so items with a common set of terms share a partial sum.
These sets are mined by greedily merging the pairs of terms or sets that save the most additions.
The result is a DAG from terms through shared sets to items. For each batch of documents, every shared set's
accumulator is computed once and added to all its parents. See Paar, "Optimized arithmetic for Reed-Solomon
encoders" (1997) for the merging, and Ding et al., "Batch query processing for web search engines" (2011).

The texts are scanned once to build a postings table restricted to the query terms. Postings are never
shuffled: only per-term counts and each task's top-k documents are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.llm.screens import might_contain, build_bloom_filter
from doorstep.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Lists,
    sizes_to_offsets,
    chunks,
    hash_words,
    expand_ranges,
)
from doorstep.scaling.joins import lookup
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.series import SkewAwareWindow, sum_before
from doorstep.scaling.staging import Sized, stage, stage_table, stage_union

_EDGE_SCHEMA = "block long, parent long, item long, child long, term long, weight long"
_HIT_SCHEMA = "item long, doc_id long, score long"

# Approximate cost of adding a posting to an accumulator, relative to adding one cell of another accumulator.
_POSTING_COST = 16

# Maximum dimension of the square matrix of terms and sets used for mining. Other terms link directly to their items.
_MINED_NODES = 2048

# Target limit on a task's total accumulator cells, and on the number of postings added to them at a time.
_MAX_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integer arithmetic, so results do not depend on summation order.

    `k1_tenths` and `b_percent` are the standard k1 and b, scaled. Given N documents with L terms in total,
    a term with document frequency df has weight `floor(1000 * ln((2N + 2) / (2df + 1)))`. In a document of
    n terms, term frequency tf multiplies that weight by `10^9 * tf div (1000 * tf + k1_tenths * m)`, where
    m is `100 - b + (b * n * N div L)`.

    Items are planned in blocks of at most `block_items` items and `block_terms` terms, excluding the terms
    of the block's last item. Only one block's plan is broadcast at a time; each block scans the postings once.
    """

    k1_tenths: int = 8
    b_percent: int = 75
    block_items: int = 2048
    block_terms: int = 1 << 19


def rank_documents(
    documents: DataFrame, items: DataFrame, count: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return (`item_id`, `rank`, `doc_id`, `score`) for each item's top `count` documents with a positive score.

    `documents` has (`doc_id`, `text`) and `items` has (`item_id`, `text`); either may be of any size. Terms
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are compared by
    64-bit hash. Repeated terms in an item count each time. Ties are broken by ascending `doc_id`.

    Null and empty texts have no terms, and such documents do not count towards N. Long texts are not
    truncated. Documents with a null ID are dropped, and rows sharing an ID are treated as separate
    documents. Items are deduplicated on ID and text; any other items with a shared or null ID are
    ranked independently. If either input is empty, the result is empty.
    """
    keyed_items_df = items.selectExpr(
        "item_id", "xxhash64(item_id, isnull(item_id), text) AS item", "text"
    )
    queries = stage(
        keyed_items_df.drop("item_id")
        .mapInArrow(
            partial(_count_terms, None),
            "item long, length long, terms array<long>, counts array<int>",
        )
        .filter("length > 0")
        .dropDuplicates(["item"]),
        terms="coalesce(sum(size(terms)), 0)",
    )
    postings = stage_table(
        documents.filter("doc_id IS NOT NULL")
        .selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
        .mapInArrow(
            partial(
                _count_terms,
                build_bloom_filter(queries.frame, "terms", queries.totals["terms"]),
            ),
            "doc_id long, length long, terms array<long>, counts array<int>",
        )
        .filter("length > 0"),
        length="coalesce(sum(length), 1)",
    )
    relative_length_expr = f"cast(length AS decimal(19)) * {scoring.b_percent * postings.rows}L DIV {postings.totals['length']}L"
    postings_with_norm_df = postings.frame.filter("size(terms) > 0").selectExpr(
        "doc_id",
        f"{scoring.k1_tenths} * ({100 - scoring.b_percent} + {relative_length_expr}) AS damping",
        "terms",
        "counts",
    )
    plans = stage_table(
        _compute_term_weights(queries, postings, scoring)
        .groupBy("block")
        .applyInArrow(plan_sharing, _EDGE_SCHEMA),
        blocks="collect_set(block)",
    )

    def search_block(block_id: int) -> DataFrame:
        plan = plans.frame.filter(f"block = {block_id}").toArrow()
        hits_df = postings_with_norm_df.mapInArrow(
            partial(_top_k_documents, plan, count), _HIT_SCHEMA
        )
        return top_n_per_group(hits_df, ["item"], "score DESC, doc_id", count)

    top_hits_df = stage_union(
        documents.sparkSession,
        f"{_HIT_SCHEMA}, rank int",
        map(search_block, plans.totals["blocks"]),
    )
    return top_hits_df.join(keyed_items_df.drop("text").distinct(), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def plan_sharing(asked: pa.Table) -> pa.Table:
    """Build the scoring DAG, as an edge list, for one `block` of (`item`, `term`, `times`, `weight`, `density`).

    Each edge adds either a `term` with its `weight` or the shared set `child` to the accumulator `parent`.
    Items take the lowest accumulator IDs, and their edges have `item` set. A set's ID is greater than
    those of its children.
    """
    items, item_indices = np.unique(asked["item"].to_numpy(), return_inverse=True)
    terms, term_counts, weights, density = (
        asked[name].to_numpy() for name in ("term", "times", "weight", "density")
    )
    # Decompose term counts into powers of two so that items can share a term even when their counts differ.
    rows, exponents = np.nonzero(
        term_counts[:, None] >> np.arange(int(term_counts.max()).bit_length()) & 1
    )
    _, first_indices, leaf_ids, usage_counts = np.unique(
        np.column_stack([terms[rows], exponents]),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    costs = _POSTING_COST * density[rows[first_indices]]
    potential_savings = (usage_counts - 1) * costs
    mined_leaves = np.argsort(-potential_savings, kind="stable")[
        : min(np.count_nonzero(potential_savings > 1), _MINED_NODES // 2)
    ]
    leaf_to_column = np.full(len(first_indices), -1)
    leaf_to_column[mined_leaves] = np.arange(len(mined_leaves))
    is_mined = leaf_to_column[leaf_ids] >= 0
    incidence = np.zeros((len(items), len(mined_leaves)), bool)
    incidence[item_indices[rows[is_mined]], leaf_to_column[leaf_ids[is_mined]]] = True

    incidence, merged_pairs = _merge_column_pairs(incidence, costs[mined_leaves])
    edge_items, edge_columns = np.nonzero(incidence)
    parents = np.concatenate(
        [
            item_indices[rows[~is_mined]],
            edge_items,
            len(items) + np.arange(merged_pairs.size) // 2,
        ]
    )
    # Operand IDs number the leaves, i.e. (term, exponent) pairs, first and the shared sets after them.
    column_to_operand = np.concatenate(
        [mined_leaves, len(first_indices) + np.arange(len(merged_pairs))]
    )
    operands = np.concatenate(
        [
            leaf_ids[~is_mined],
            column_to_operand[edge_columns],
            column_to_operand[merged_pairs.ravel()],
        ]
    )
    is_set = operands >= len(first_indices)
    source_indices = first_indices.take(operands, mode="clip")
    return pa.table(
        {
            "block": pa.repeat(asked["block"][0], len(parents)),
            "parent": parents,
            "item": pa.array(
                items.take(parents, mode="clip"), mask=parents >= len(items)
            ),
            "child": pa.array(operands - len(first_indices) + len(items), mask=~is_set),
            "term": pa.array(terms[rows[source_indices]], mask=is_set),
            "weight": pa.array(
                weights[rows[source_indices]] << exponents[source_indices], mask=is_set
            ),
        }
    )


def _merge_column_pairs(
    incidence: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily merge column pairs, returning the new item-column incidence matrix and each added column's source pair."""
    merged_pairs = np.zeros((0, 2), np.int64)
    while len(costs):
        cooccurrence = incidence.T.astype(np.float32) @ incidence.astype(np.float32)
        # A merged pair is summed once rather than once per item, but each item still has to add that sum.
        savings = np.triu(
            (cooccurrence - 1) * np.add.outer(costs, costs, dtype=np.float32)
            - cooccurrence,
            1,
        )
        best_partners = savings.argmax(axis=1)
        pairs = []
        paired_columns = set()
        best_savings = savings[np.arange(len(costs)), best_partners]
        for column in np.argsort(-best_savings, kind="stable")[
            : np.count_nonzero(best_savings > 0)
        ]:
            if (
                paired_columns.isdisjoint(pair := (column, best_partners[column]))
                and len(costs) + len(pairs) < _MINED_NODES
            ):
                pairs.append(pair)
                paired_columns.update(pair)
        if not pairs:
            break
        left_columns, right_columns = np.transpose(pairs)
        shared = incidence[:, left_columns] & incidence[:, right_columns]
        incidence = np.column_stack([incidence, shared])
        incidence[:, left_columns] ^= shared
        incidence[:, right_columns] ^= shared
        costs = np.append(costs, np.ones(len(pairs)))
        merged_pairs = np.concatenate([merged_pairs, pairs])
    return incidence, merged_pairs


class _BatchScorer:
    """Scores batches of documents using one block's plan."""

    def __init__(self, plan: pa.Table):
        self.items = np.unique(plan["item"].drop_null().to_numpy())
        self.size = pc.max(plan["parent"]).as_py() + 1
        term_edges = plan.filter(plan["term"].is_valid()).sort_by("term")
        self.terms, self.firsts, self.fanouts = np.unique(
            term_edges["term"], return_index=True, return_counts=True
        )
        self.targets = term_edges["parent"].to_numpy()
        self.weights = term_edges["weight"].to_numpy()
        set_edges = plan.filter(plan["child"].is_valid()).sort_by("child")
        self.links = list(
            zip(set_edges["parent"].to_pylist(), set_edges["child"].to_pylist())
        )

    def scores(self, documents: pa.RecordBatch) -> np.ndarray:
        """Return the score matrix, with one row per item and one column per document."""
        doc_terms = Lists(
            documents["terms"].flatten().to_numpy(),
            sizes_to_offsets(documents["terms"].value_lengths().to_numpy()),
        )
        term_indices = np.searchsorted(self.terms, doc_terms.values).clip(
            max=len(self.terms) - 1
        )
        is_query_term = self.terms[term_indices] == doc_terms.values
        term_indices = term_indices[is_query_term]
        doc_indices = doc_terms.owners[is_query_term]
        term_freqs = (
            documents["counts"].flatten().to_numpy()[is_query_term].astype(np.int64)
        )
        impacts = (
            10**9
            * term_freqs
            // (1000 * term_freqs + documents["damping"].to_numpy()[doc_indices])
        )

        accumulators = np.zeros((self.size, len(documents)), np.int64)
        fanouts = self.fanouts[term_indices]
        for chunk in np.array_split(
            np.arange(len(term_indices)), fanouts.sum() // _MAX_BATCH_CELLS + 1
        ):
            edge_indices = expand_ranges(
                self.firsts[term_indices[chunk]], fanouts[chunk]
            ).values
            posting_indices = np.repeat(chunk, fanouts[chunk])
            flat_indices = (
                self.targets[edge_indices] * len(documents)
                + doc_indices[posting_indices]
            )
            np.add.at(
                accumulators.reshape(-1),
                flat_indices,
                self.weights[edge_indices] * impacts[posting_indices],
            )
        for parent, child in self.links:
            accumulators[parent] += accumulators[child]
        return accumulators[: len(self.items)]


def _count_terms(screen: np.ndarray | None, batches) -> Iterator[pa.RecordBatch]:
    """Yield each text's ID, length, distinct terms and term counts, applying the Bloom filter `screen` if given."""
    for batch in chunks(batches):
        words = hash_words(batch["text"], ALPHANUMERIC_TRANSLATION)
        terms, counts = (
            words if screen is None else words.keep(might_contain(screen, words.values))
        ).counted()
        counts = terms._replace(values=counts.astype(np.int32))
        columns = [batch.column(0), words.sizes, terms.to_arrow(), counts.to_arrow()]
        yield pa.record_batch(
            columns, [batch.schema.names[0], "length", "terms", "counts"]
        )


def _compute_term_weights(asked: Sized, postings: Sized, scoring: Bm25) -> DataFrame:
    """Assign items to blocks and join IDF weights for `plan_sharing`, dropping terms that cannot affect a score."""
    doc_freqs_df = (
        postings.frame.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .agg(*exprs("count(*) AS df"))
    )
    weight_expr = f"floor(1000 * ln({2 * postings.rows + 2}D / (2 * df + 1))) AS weight"
    density_expr = f"df / {postings.rows or 1}L AS density"
    weights = stage(
        doc_freqs_df.selectExpr("term", weight_expr, density_expr).filter("weight > 0")
    )
    item_size_expr = (
        f"greatest(size(terms), {-(-scoring.block_terms // scoring.block_items)})"
    )
    queries_df = asked.frame.selectExpr("*", "0 AS queue")
    offsets_df = SkewAwareWindow(queries_df, ["queue"], ["item"], asked.rows).scan(
        queries_df, before=sum_before(item_size_expr)
    )
    query_terms_df = offsets_df.selectExpr(
        f"before DIV {scoring.block_terms} AS block",
        "item",
        "inline(arrays_zip(terms, counts)) AS (term, times)",
    )
    return lookup(
        query_terms_df, weights, ["term"], ["item"], "inner", asked.totals["terms"]
    )


def _top_k_documents(plan: pa.Table, count: int, batches) -> Iterator[pa.RecordBatch]:
    """Yield each item's top `count` documents within one partition."""
    scorer = _BatchScorer(plan)
    batch_size = max(_MAX_BATCH_CELLS // scorer.size, count)
    thresholds = np.ones(len(scorer.items), np.int64)
    top_hits = np.zeros((3, 0), np.int64)
    for documents in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        scores = scorer.scores(documents)
        items_over_limit = np.flatnonzero(
            (scores >= thresholds[:, None]).sum(axis=1) > count
        )
        if len(items_over_limit):
            thresholds[items_over_limit] = np.partition(
                scores[items_over_limit], -count, axis=1
            )[:, -count]
        item_indices, doc_indices = np.nonzero(scores >= thresholds[:, None])
        top_hits = np.hstack(
            [
                top_hits,
                [
                    item_indices,
                    documents["doc_id"].to_numpy()[doc_indices],
                    scores[item_indices, doc_indices],
                ],
            ]
        )
        top_hits = top_hits[:, np.lexsort([top_hits[1], -top_hits[2], top_hits[0]])]
        ranks = np.arange(1, top_hits.shape[1] + 1) - np.searchsorted(
            top_hits[0], top_hits[0]
        )
        thresholds[top_hits[0, ranks == count]] = top_hits[2, ranks == count]
        top_hits = top_hits[:, ranks <= count]
    yield pa.record_batch(
        {"item": scorer.items[top_hits[0]], "doc_id": top_hits[1], "score": top_hits[2]}
    )
