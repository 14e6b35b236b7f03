"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from pithead.llm.components import connected_components
from pithead.llm.documents import document_key, unique_column_name
from pithead.llm.scratch import materialize_to_scratch
from pithead.llm.trie_join import find_spanning_edges
from pithead.operators.joins import skew_aware_join

SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. A text with
    fewer than `shingle_words` words forms a single shingle. Null texts and texts without words return 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(content.as_py() or b"")
                for content in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `document` key, `doc_id`, `fingerprint`, `component_id` and `is_first` for every row of `docs`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component is a group.
    `component_id` is the group's smallest non-null `doc_id`, and `is_first` flags that document, with ties broken by
    text hash. Texts without words are matched like any others. Fingerprints are deduplicated before the similarity
    join, so exact duplicates do not increase its size.
    """
    hashed_df = docs.select(
        document_key().alias("document"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize_to_scratch(hashed_df, "simhashes")
    sort_key = struct(col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct_df = materialize_to_scratch(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-simhashes",
    )

    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = materialize_to_scratch(components_df, "simhash-groups")
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    canonical_lookup_df = skew_aware_join(
        components_df.drop("first"), canonical_df, ["root"]
    ).drop("root")
    return skew_aware_join(hashed_df, canonical_lookup_df, ["fingerprint"]).select(
        "document",
        "document.doc_id",
        "fingerprint",
        col("first.document.doc_id").alias("component_id"),
        (col("document") == col("first.document")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row for the first document in each of the `near_duplicate_groups`."""
    join_key = unique_column_name(docs, "_document")
    canonical_df = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    # An inner join, unlike a semi-join, lets Spark reuse the partitioning and avoid a second shuffle on the key.
    matched_df = docs.withColumn(join_key, document_key()).join(
        canonical_df.select(col("document").alias(join_key)).distinct(), join_key
    )
    return matched_df.dropDuplicates([join_key]).drop(join_key)
