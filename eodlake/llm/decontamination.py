"""Benchmark decontamination: a size-partitioned MinHash containment search with exact shingle verification.

An item leaks into a document that contains at least ``threshold`` of the item's distinct word shingles. Jaccard
similarity is unsuitable because it decreases with document length. Containment is estimated instead:

1. Items are partitioned by size, in powers of two. A partition's upper size bound determines how many of a
   contained item's shingles can be missing, and its items get bottom-k MinHash signatures slightly longer than that.
2. A document's sketch is all its shingle hashes up to the largest value in any signature, so it grows with the
   document and stays comparable to the signature of the shortest item.
3. A pair is a candidate if the number of signature values missing from the sketch does not exceed the allowed
   number of missing shingles. Every contained item passes this test, so there are no false negatives.
4. Candidates are verified by comparing their shingles as text.

Words are lowercased runs of letters, marks and digits, so matching ignores case, spacing and punctuation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    inline_outer,
    least,
    length,
    lit,
    lower,
    md5,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from eodlake.llm.rows import document_key, keyed_rows
from eodlake.llm.side_tables import join_side_table
from eodlake.llm.texts import text_or_empty
from eodlake.workspace import materialize_as_parquet

# Number of hashes in a signature beyond the maximum number of missing shingles allowed in its size partition.
EXTRA_SIGNATURE_HASHES = 2
# Shingles shared by more items than this, such as task boilerplate, are used in a signature only as a last resort.
COMMON_SHINGLE_ITEMS = 16


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's materialized shingles and signatures. Items with identical words share one ``item`` key."""

    members: DataFrame
    shingles: DataFrame
    signatures: DataFrame
    cutoff_by_width: dict[int, int]

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, item_id, shared_shingles, item_shingles, containment) for pairs that meet the threshold.

        Duplicate rows in either table count once. Null ids are reported as null. Null or empty texts match no item,
        long texts are searched in full, and empty input produces empty output. The threshold is inclusive.
        """
        pairs = join_side_table(
            self._contained(docs), self.members, "item", spread="key"
        )
        return pairs.select(
            "key.doc_id", "item_id", "shared_shingles", "item_shingles", "containment"
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, contaminated, matched item count and maximum containment (or 0) for each row of ``docs``."""
        item_counts = self.members.groupBy("item").agg(count("*").alias("copies"))
        match_stats = (
            join_side_table(self._contained(docs), item_counts, "item", spread="key")
            .groupBy("key")
            .agg(
                F.sum("copies").alias("n_items"),
                F.max("containment").alias("containment"),
            )
        )
        return (
            docs.select(document_key())
            .join(match_stats, "key", "left")
            .select(
                "key.doc_id",
                col("n_items").isNotNull().alias("contaminated"),
                "n_items",
                "containment",
            )
            .fillna(0, ["n_items", "containment"])
        )

    def clean_rows(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item, preserving all columns and duplicates."""
        contaminated = materialize_as_parquet(
            self._contained(docs).select("key").distinct(), "contaminated"
        )
        return join_side_table(
            keyed_rows(docs), contaminated, "key", spread="key", how="left_anti"
        ).select("row.*")

    def _contained(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(document_key(), "text")
        candidates = materialize_as_parquet(self._candidates(texts), "candidates")
        candidate_texts = join_side_table(
            texts, candidates.select("key"), "key", spread="key", how="left_semi"
        )
        matched_shingles = join_side_table(
            self._document_shingles(candidate_texts),
            self.shingles.select("hash"),
            "hash",
            spread="key",
            how="left_semi",
        )
        return (
            join_side_table(candidates, self.shingles, "item", spread="key")
            .join(matched_shingles, ["key", "shingle"], "left_semi")
            .groupBy("key", "item", "item_shingles", "needed")
            .agg(count("*").alias("shared_shingles"))
            .filter(col("shared_shingles") >= col("needed"))
            .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        sketches = (
            self._document_shingles(texts)
            .filter(col("hash") <= col("cutoff"))
            .select("key", "hash")
        )
        return (
            join_side_table(sketches, self.signatures, "hash", spread="key")
            .groupBy("key", "item", "least_matches")
            .count()
            .filter(col("count") >= col("least_matches"))
            .select("key", "item")
        )

    def _document_shingles(self, texts: DataFrame) -> DataFrame:
        width_cutoffs = array(
            *(
                struct(lit(width), lit(cutoff))
                for width, cutoff in self.cutoff_by_width.items()
            )
        )
        shingle_positions = (
            texts.select("key", _words().alias("words"))
            .select(
                "*",
                inline(width_cutoffs.cast("array<struct<width: int, cutoff: bigint>>")),
            )
            .select("*", explode(_shingle_starts()).alias("start"))
        )
        word_cols = _shingle_words(col("start"), max(self.cutoff_by_width, default=1))
        return shingle_positions.select("key", "cutoff", *_text_and_hash(word_cols))


def index_benchmark(
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = 3
) -> BenchmarkIndex:
    """Index ``items`` (item_id, text) for containment search.

    An item shorter than a shingle must match in full. Items with fewer than ``min_item_words`` words, including
    null and empty ones, are too short to indicate a leak and are skipped. An empty benchmark finds no leaks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    tokenized = (
        items.select("item_id", _words().alias("words"))
        .filter(size("words") >= max(min_item_words, 1))
        .withColumn("item", unhex(md5(array_join("words", " "))))
    )
    shingles = materialize_as_parquet(
        _item_shingles(
            tokenized.select("item", "words").distinct(), shingle_words, threshold
        ),
        "shingles",
    )
    signatures = materialize_as_parquet(_signatures(shingles, threshold), "signatures")
    cutoffs = signatures.groupBy("width").agg(F.max("hash")).collect()
    members = materialize_as_parquet(
        tokenized.select("item", "item_id").distinct(), "items"
    )
    return BenchmarkIndex(members, shingles, signatures.drop("width"), dict(cutoffs))


def _item_shingles(items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Explode each item into its distinct shingles.

    Uses an outer generator, as Spark would otherwise infer a filter that re-tokenizes the text for every shingle.
    """
    shingle_array = transform(
        _shingle_starts(),
        lambda start: struct(*_text_and_hash(_shingle_words(start, shingle_words))),
    )
    return (
        items.withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("shingles", array_distinct(shingle_array))
        .withColumn("item_shingles", size("shingles").cast("bigint"))
        .select("item", "width", "item_shingles", inline_outer("shingles"))
        .withColumn("needed", _min_overlap(col("item_shingles"), threshold))
    )


def _signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return (item, width, hash, least_matches) for each item's bottom-k hashes, with k set by its size partition."""
    n_shingles = col("item_shingles")
    partition_bound = F.pow(2, length(F.bin(n_shingles))) - 1
    signature_length = least(
        n_shingles,
        partition_bound
        - _min_overlap(partition_bound, threshold)
        + EXTRA_SIGNATURE_HASHES,
    ).cast("bigint")
    common_hashes = (
        shingles.groupBy("hash").count().filter(col("count") > COMMON_SHINGLE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(
        col("count").asc_nulls_first(), "hash"
    )
    return (
        join_side_table(shingles, common_hashes, "hash", spread="item", how="left")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= signature_length)
        .select(
            "item",
            "width",
            "hash",
            (signature_length - (n_shingles - col("needed"))).alias("least_matches"),
        )
    )


def _min_overlap(n_shingles: Column, threshold: float) -> Column:
    """Return the minimum number of shared shingles that meets the threshold.

    Rounds before taking the ceiling, since floating-point error can push the product just above an integer.
    """
    return ceil(F.round(n_shingles * threshold, 6))


def _words() -> Column:
    return array_remove(
        split(lower(text_or_empty("text")), r"[^a-z\p{L}\p{M}\p{N}]"), ""
    )


def _shingle_starts() -> Column:
    last_start = size("words") - col("width")
    return when(last_start >= 0, sequence(lit(0), last_start))


def _shingle_words(start: Column, max_width: int) -> list[Column]:
    """Return a shingle's words. Those past the row's ``width`` are null, which ``concat_ws`` and ``xxhash64`` skip."""
    return [
        when(col("width") > offset, get("words", start + offset))
        for offset in range(max_width)
    ]


def _text_and_hash(word_cols: list[Column]) -> tuple[Column, Column]:
    return concat_ws(" ", *word_cols).alias("shingle"), xxhash64(*word_cols).alias(
        "hash"
    )
