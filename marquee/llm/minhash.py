"""Group near-duplicate documents using sketches, LSH banding and exact Jaccard similarity.

No step enumerates all pairs in a bucket or drops an oversized bucket:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Each member of an LSH bucket is compared only with the bucket's lowest id (the pivot).
3. A bucket is resolved once its non-pivot members are all in one group. Members of unresolved
   buckets go through an exact prefix filter (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008), which prunes those that share only boilerplate. The remaining
   candidates are again compared with one pivot first, and then only across different groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from marquee.llm.arrays import to_int64_list_array
from marquee.llm.shingles import (
    compute_band_keys,
    intersection_size,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from marquee.llm.texts import map_texts
from marquee.operators.graph import (
    component_roots,
    update_component_roots,
    build_undirected_edges,
)
from marquee.operators.skew import sparse_salted_join, with_group_totals
from marquee.workspace import written


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match at a Jaccard similarity of at least `percent` on shingles of `words` words.

    The default banding misses a pair at 80% similarity with a probability of 3 in a million, and
    more similar pairs less often.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (its group's lowest id) and `kept` per row.

    Every match is verified on the full shingle sets of the untruncated texts. Rows with a null id,
    null text or no words are never matched and always kept. Rows that share an id are treated as
    one document, which can match on any of their texts. Other columns are ignored, and empty input
    returns no rows.
    """
    sketches = written(
        docs.select("doc_id", inline(array(_compute_sketch("text", likeness))))
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    min_doc_id = F.min("doc_id").alias("first_copy")
    copies = with_group_totals(
        sketches.filter(is_matchable), ["digest"], [min_doc_id], ["doc_id"]
    )
    members = written(_get_bucket_members(copies.filter("doc_id = first_copy")))
    texts = docs.select(col("doc_id").alias("node"), "text")
    texts = written(
        texts.join(written(members.select("node").distinct()), "node").distinct()
    )

    edges = _confirmed(
        build_undirected_edges(members, "node", "pivot"), texts, likeness
    )
    roots = component_roots(
        edges.union(written(build_undirected_edges(copies, "doc_id", "first_copy")))
    )
    unresolved = _filter_multi_group_buckets(members.filter("node != pivot"), roots)
    roots = _resolve_components(
        texts.join(unresolved, "node", "left_semi"), texts, roots, likeness
    )
    return (
        sketches.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group, plus all rows with a null id.

    If several rows share that id, the one whose text sorts first is kept. All columns are preserved.
    """
    groups = find_near_duplicate_groups(docs, likeness).filter("doc_id IS NOT NULL")
    duplicate_ids = written(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_by_text = min_by(struct("*"), struct("text")).alias("row")
    deduped = (
        docs.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_by_text)
    )
    return unique_docs.unionByName(deduped.select("row.*"))


def _compute_sketch(text: str, likeness: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, likeness.words)
        sketches = compute_similarity_sketches(
            shingle_sets, likeness.bands * likeness.band_size
        )
        keys = compute_band_keys(sketches, likeness.bands)
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "buckets": to_int64_list_array(
                keys.ravel(), np.full(len(shingle_sets), likeness.bands)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>", text
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each `node` of every multi-member `bucket`, with the lowest node as `pivot`."""
    entries = sketches.select(
        col("doc_id").alias("node"), explode("buckets").alias("bucket")
    )
    bounds = F.min("node").alias("pivot"), F.max("node").alias("last")
    return with_group_totals(
        entries, ["bucket"], bounds, ["node"], "pivot < last"
    ).drop("last")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `pairs` (high, low) whose exact Jaccard similarity meets the threshold."""

    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = compute_shingle_sets(encoded.dictionary, likeness.words)
        left, right = encoded.indices.to_numpy().reshape(2, -1)
        overlap = np.array(
            [intersection_size(sets[a], sets[b]) for a, b in zip(left, right)]
        )
        sizes = np.array([len(shingles) for shingles in sets])
        return pa.array(
            100 * overlap >= likeness.percent * (sizes[left] + sizes[right] - overlap)
        )

    pairs = written(pairs)
    high_texts, low_texts = (
        sparse_salted_join(
            pairs, texts.toDF(side, f"{side}_text"), [side], [other_side]
        )
        for side, other_side in (("high", "low"), ("low", "high"))
    )
    text_pairs = high_texts.join(low_texts, ["high", "low"])
    matches = text_pairs.filter(
        map_texts(is_similar, "boolean", "high_text", "low_text")
    )
    return written(matches.select("high", "low"))


def _filter_multi_group_buckets(
    entries: DataFrame, roots: DataFrame, *totals: Column
) -> DataFrame:
    """Return `entries` in buckets spanning multiple groups, with `root` and bucket `totals`."""
    with_roots = entries.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    spans_groups = (F.min("root") < F.max("root")).alias("divided")
    return with_group_totals(
        with_roots, ["bucket"], [spans_groups, *totals], ["node"], "divided"
    )


def _resolve_components(
    unresolved_texts: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return `roots` after merging all groups connected by matches among `unresolved_texts`."""
    unresolved_texts = written(unresolved_texts)
    if unresolved_texts.isEmpty():
        return roots
    entries = written(_build_prefix_index(unresolved_texts, likeness))
    for generate_pairs in (_pair_with_best_candidate, _pair_across_groups):
        entries = written(_prune_candidates(entries, roots))
        if entries.isEmpty():
            break
        edges = _confirmed(generate_pairs(entries), texts, likeness)
        if not edges.isEmpty():
            roots = update_component_roots(roots, edges)
    return roots


def _build_prefix_index(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index each `node` by every shingle (`bucket`) that could be the rarest shared with a match.

    All rarer shingles would then be unshared, which bounds the size of the matching document.
    `room` is that upper bound, and each node's `size` must be within the other's `room`.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(batch, likeness.words)
        return to_int64_list_array(
            np.concatenate(sets), [len(hashes) for hashes in sets]
        )

    shingle_hashes = map_texts(hash_shingles, "array<long>", "text").alias("members")
    # Materialize, or Spark would hash each text three times and start a second worker per task.
    shingle_sets = written(
        texts.select("node", F.hash("text").alias("version"), shingle_hashes)
    )
    shingles = shingle_sets.withColumn("size", size("members")).select(
        "node", "version", "size", explode("members").alias("bucket")
    )
    doc_freq = count("*").alias("holders")
    shared_shingles = with_group_totals(
        shingles, ["bucket"], [doc_freq], ["node"], "holders > 1"
    )
    by_freq_desc = sort_array(collect_list(struct("holders", "bucket")), asc=False)
    percent = likeness.percent
    max_match_size = f"(commoner + 1L) * {100 + percent} div {percent} - size"
    return (
        shared_shingles.groupBy("node", "version", "size")
        .agg(by_freq_desc["bucket"].alias("buckets"))
        .select("node", "size", posexplode("buckets").alias("commoner", "bucket"))
        .filter(f"100L * (commoner + 1) >= {percent}L * size")
        .selectExpr("node", "size", "bucket", f"{max_match_size} AS room")
    )


def _prune_candidates(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Drop single-group buckets and entries with no size-compatible candidate in their bucket."""
    bounds = F.min("size").alias("least_size"), F.max("room").alias("most_room")
    return (
        _filter_multi_group_buckets(entries.drop("root"), roots, *bounds)
        .filter("least_size <= room AND size <= most_room")
        .select("node", "size", "bucket", "room", "root")
    )


def _pair_with_best_candidate(entries: DataFrame) -> DataFrame:
    """Pair each entry with the member of its bucket that has the fewest unshared shingles."""
    best_candidate = max_by(struct("*"), struct(col("room") - col("size"), "node"))
    pivots = (
        entries.groupBy("bucket").agg(best_candidate.alias("pivot")).select("pivot.*")
    )
    return _build_candidate_pairs(entries, pivots)


def _pair_across_groups(entries: DataFrame) -> DataFrame:
    """Pair each entry with those outside its bucket's largest group, avoiding pairs within it."""
    group_sizes = entries.groupBy("bucket", "root").count()
    largest = group_sizes.groupBy("bucket").agg(
        expr("max_by(root, (count, root)) AS main")
    )
    candidates = sparse_salted_join(entries, largest, ["bucket"], ["node"]).filter(
        "root != main"
    )
    return _build_candidate_pairs(entries, candidates)


def _build_candidate_pairs(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    right = candidates.select(
        "bucket", struct("node", "size", "room", "root").alias("other")
    )
    compatible_pairs = sparse_salted_join(entries, right, ["bucket"], ["node"]).filter(
        "root != other.root AND size <= other.room AND other.size <= room"
    )
    return build_undirected_edges(compatible_pairs, "node", "other.node")
