"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it.
Items are therefore partitioned by size, in powers of two, and for each partition documents are split into windows
no larger than its items. If a document contains a fraction `t` of an item's shingles, at any positions,
each of the item's MinHashes matches that of some window with probability at least `t / 2`. Pairs with
enough matching MinHashes under this bound are verified against their shingles. See Zhu et al., "LSH
Ensemble: Internet-scale domain search" (2016).

An item shorter than a shingle is treated as one shingle of its own width. Each such width is an extra partition,
identified by the negated width, whose windows are a document's individual shingles of that width.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.llm.screens import might_contain, build_bloom_filter
from doorstep.llm.similarity import binomial_lower_bound
from doorstep.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Lists,
    chunks,
    hash_words,
    minhash_signatures,
    hash_ngrams,
    expand_ranges,
)
from doorstep.run import log_counters
from doorstep.scaling.staging import Sized, stage

# Scripts written without spaces, in which each character counts as a word: Thai, Lao, Tibetan, Myanmar, Khmer,
# Kana and Han.
UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"

# Non-ASCII spaces and punctuation: Latin, general, ideographic and full-width.
PUNCTUATION_PATTERN = "[\u00a0¡«»¿\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"

# Different texts may share an id. `content`, a hash of a text's Bloom-filtered shingles, distinguishes them.
_CANDIDATE_DOC_KEY = ("doc_id", "content")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    hashes: int = 96,
    miss_probability: float = 1e-6,
    min_words: int = 1,
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `containment`) where a document has at least `threshold` of an item's shingles.

    `documents` has (`doc_id`, `text`) and `benchmark` has (`item_id`, `text`); either may be of any size.
    ASCII case and punctuation are ignored, and each character of an unspaced script is a word. An item
    shorter than a shingle must appear in full in the document. Containment is exact over 64-bit shingle
    hashes, and the false negative rate for a pair at the threshold is at most `miss_probability`.

    Null and empty texts match nothing. Items with fewer than `min_words` words are skipped and counted
    in `items_refused`. Long texts are searched in full. Documents with a null id are excluded; an item
    with a null id is still reported. Rows that share an id produce one result, with the highest
    containment. If either table is empty, so is the result.
    """
    sketch_items = partial(_sketch_items, shingle_words, hashes)
    is_searchable = f"words >= {max(min_words, 1)}"
    all_items = stage(
        benchmark.selectExpr("cast(item_id AS bigint) AS item_id", "text").mapInArrow(
            sketch_items,
            "item_id long, words long, item long, size_class int, wanted array<long>, keys array<long>",
        ),
        refused=f"count_if(NOT {is_searchable})",
        shingles="coalesce(sum(size(wanted)), 0)",
        classes=f"collect_set(if({is_searchable}, size_class, NULL))",
    )
    log_counters(
        "decontamination",
        {"items": all_items.rows, "items_refused": all_items.totals["refused"]},
    )
    items = all_items.narrowed(all_items.frame.filter(is_searchable))
    bloom_filter = build_bloom_filter(
        items.frame, "wanted", all_items.totals["shingles"]
    )
    sketch_windows = partial(
        _sketch_windows,
        shingle_words,
        hashes,
        threshold,
        sorted(all_items.totals["classes"]),
        bloom_filter,
    )
    candidate_docs = stage(
        documents.filter("doc_id IS NOT NULL")
        .selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
        .mapInArrow(
            sketch_windows,
            "doc_id long, content long, held array<long>, keys array<long>",
        )
    ).frame

    index = items.narrowed(
        items.frame.selectExpr("item", "explode(keys) AS key").distinct()
    )
    candidate_pairs = (
        candidate_docs.selectExpr(*_CANDIDATE_DOC_KEY, "explode(keys) AS key")
        .join(index.hinted, "key")
        .groupBy(*_CANDIDATE_DOC_KEY, "item")
        .count()
        .filter(
            f"count >= {binomial_lower_bound(hashes, threshold / 2, miss_probability)}"
        )
    )
    return _compute_containment(candidate_pairs, candidate_docs, items).filter(
        f"containment >= {threshold}"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 3, **options
) -> DataFrame:
    """Drop the rows of `documents` whose id is matched by `find_benchmark_items`, keeping all columns.

    By default, items of one or two words are skipped and counted in `items_refused`, since an answer
    such as "yes" appears in most clean documents.
    """
    matches = find_benchmark_items(documents, benchmark, min_words=min_words, **options)
    contaminated_ids = stage(matches.select("doc_id")).hinted
    return documents.join(
        contaminated_ids, documents["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _compute_containment(
    candidate_pairs: DataFrame, candidate_docs: DataFrame, items: Sized
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `containment`) for the candidate pairs that share at least one shingle.

    The item's shingles are exploded and joined individually. A pair's cost therefore depends on the item's size,
    not the document's, and a page that contains a whole benchmark is verified in parallel across all tasks.
    """
    item_shingles = items.narrowed(
        items.frame.select("item", "item_id", "wanted").distinct()
    )
    return (
        candidate_pairs.join(item_shingles.hinted, "item")
        .selectExpr(
            *_CANDIDATE_DOC_KEY,
            "item",
            "item_id",
            "size(wanted) AS size",
            "explode(wanted) AS shingle",
        )
        .join(
            candidate_docs.selectExpr(*_CANDIDATE_DOC_KEY, "explode(held) AS shingle"),
            [*_CANDIDATE_DOC_KEY, "shingle"],
            "left_semi",
        )
        .groupBy(*_CANDIDATE_DOC_KEY, "item", "item_id", "size")
        .count()
        .groupBy("doc_id", "item_id")
        .agg(*exprs("max(count / size) AS containment"))
    )


def _words(texts: pa.Array) -> Lists:
    if pc.any(
        pc.match_substring_regex(
            texts, f"{UNSPACED_SCRIPT_PATTERN}|{PUNCTUATION_PATTERN}"
        )
    ).as_py():
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, PUNCTUATION_PATTERN, " "),
            UNSPACED_SCRIPT_PATTERN,
            r" \0 ",
        )
    return hash_words(texts, ALPHANUMERIC_TRANSLATION)


def _to_index_keys(signatures: np.ndarray, size_class) -> np.ndarray:
    """Pack each MinHash with its hash function index and size class, so keys are distinct across both."""
    return (
        signatures.astype(np.int64)
        | np.arange(signatures.shape[1]) << 32
        | np.asarray(size_class, np.int64) << 56
    )


def _sketch_items(width: int, hashes: int, batches):
    for batch in chunks(batches):
        words = _words(batch["text"])
        is_complete = words.places >= np.minimum(words.sizes, width)[words.owners] - 1
        shingle_sets = hash_ngrams(words, width).keep(is_complete).distinct()
        non_empty = words.sizes > 0
        size_class = np.where(
            words.sizes < width, -words.sizes, np.log2(shingle_sets.sizes.clip(1))
        ).astype(np.int32)
        keys = _to_index_keys(
            minhash_signatures(
                Lists(shingle_sets.values, np.unique(shingle_sets.bounds)), hashes
            ),
            size_class[non_empty, None],
        )
        keys = _group_by_owner(
            np.flatnonzero(non_empty).repeat(hashes), keys.ravel(), len(batch)
        )
        item_hash = shingle_sets.total(shingle_sets.values).view(np.int64)
        columns = [
            batch["item_id"],
            words.sizes,
            item_hash,
            size_class,
            shingle_sets.to_arrow(),
            keys.to_arrow(),
        ]
        yield pa.record_batch(
            columns, ["item_id", "words", "item", "size_class", "wanted", "keys"]
        )


def _sketch_windows(
    width: int,
    hashes: int,
    threshold: float,
    size_classes: list[int],
    screen: np.ndarray,
    batches,
):
    """Yield each document's window MinHashes and shingles, omitting those ruled out by the Bloom filter `screen`."""
    for batch in chunks(batches):
        words = _words(batch["text"])
        keys = []
        matched_shingles = []
        for ngram_size, classes in groupby(
            size_classes, lambda size_class: -size_class if size_class < 0 else width
        ):
            shingles = hash_ngrams(words, ngram_size).keep(
                words.places >= ngram_size - 1
            )
            if ngram_size < width:
                shingles = shingles.keep(
                    might_contain(screen, shingles.values)
                ).distinct()
            bloom_mask = might_contain(screen, shingles.values)
            matched_shingles.append(shingles.keep(bloom_mask))
            keys += [
                _window_keys(shingles, bloom_mask, size_class, hashes, threshold)
                for size_class in classes
            ]
        if matched_shingles:
            keys = _union_lists(keys)
            matched_shingles = _union_lists(matched_shingles)
            columns = [
                batch["doc_id"],
                matched_shingles.total(matched_shingles.values).view(np.int64),
                matched_shingles.to_arrow(),
                keys.to_arrow(),
            ]
            yield pa.record_batch(
                columns, [*_CANDIDATE_DOC_KEY, "held", "keys"]
            ).filter(keys.sizes > 0)


def _window_keys(
    shingles: Lists,
    bloom_mask: np.ndarray,
    size_class: int,
    hashes: int,
    threshold: float,
) -> Lists:
    """Return each document's window keys for one size class, keeping only those that could match an item."""
    window_size = 1 << max(size_class, 0)
    matched = shingles.keep(bloom_mask)
    meets_threshold = np.repeat(matched.sizes >= threshold * window_size, matched.sizes)
    hit_indices = np.flatnonzero(bloom_mask)[meets_threshold]
    doc_indices = matched.owners[meets_threshold]
    starts, first_hits = np.unique(
        hit_indices - (hit_indices - shingles.bounds[doc_indices]) % window_size,
        return_index=True,
    )
    positions = expand_ranges(
        starts,
        np.minimum(window_size, shingles.bounds[doc_indices[first_hits] + 1] - starts),
    )
    windows = Lists(shingles.values[positions.values], positions.bounds)
    signatures = minhash_signatures(windows, hashes)
    can_match = signatures == minhash_signatures(
        windows.keep(bloom_mask[positions.values]), hashes
    )
    return _group_by_owner(
        doc_indices[first_hits].repeat(can_match.sum(axis=1)),
        _to_index_keys(signatures, size_class)[can_match],
        len(matched.sizes),
    )


def _group_by_owner(owners: np.ndarray, values: np.ndarray, num_texts: int) -> Lists:
    order = np.argsort(owners, kind="stable")
    return Lists(
        values[order], np.searchsorted(owners[order], np.arange(num_texts + 1))
    )


def _union_lists(parts: Sequence[Lists]) -> Lists:
    """Return the deduplicated union of each text's values across all `parts`."""
    owners = np.concatenate([part.owners for part in parts])
    values = np.concatenate([part.values for part in parts])
    return _group_by_owner(owners, values, len(parts[0].sizes)).distinct()
