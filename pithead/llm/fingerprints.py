"""I-Match document fingerprints with randomised lexicons, in built-in functions only.

Very common terms say nothing about a document and very rare ones are noise, so only the lexicon in between is
kept. One hash of a document's lexicon terms breaks with any edit to them. Further hashes therefore each cover a
random subset of the lexicon, and survive the edits that miss it (Kołcz, Chowdhury and Alspector, 2004).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    lower,
    lpad,
    reverse,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pithead.llm.documents import document_key, text_or_empty
from pithead.llm.expressions import let
from pithead.llm.scratch import materialize_to_scratch
from pithead.operators.joins import broadcast_if_small

TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Each subset holds one in so many lexicon terms. Dense ones suit short texts and small edits, sparse ones the rest.
SUBSET_SPARSITIES = (
    2,
    4,
    8,
    *(16, 32, 64, 128, 256, 512) * 6,
    *(1024, 2048, 4096, 8192, 16384, 32768) * 6,
)
COMPARED_SIGNATURES = 12

# The sparsest subsets are drawn from a pool of one in so many terms, which saves each a pass over all of a text's.
POOL_SPARSITY = 32


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """The `term`s whose normalised inverse document frequency, ln(N / df) / ln(N), lies within `idf_band`.

    Terms are lower-cased runs of letters and digits. N and df count distinct texts, so that a text's copies cannot
    push its terms out of the band. No rows give no terms.
    """
    texts = docs.select(text_or_empty().alias("text"))
    total = texts.select(xxhash64("text")).distinct().count()
    most, fewest = (total ** (1 - idf) for idf in idf_band)
    frequencies = (
        texts.distinct()
        .select(explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .count()
    )
    in_band = col("count").between(fewest, most) & (col("term") != "")
    return materialize_to_scratch(frequencies.filter(in_band).select("term"), "lexicon")


def fingerprint_documents(
    docs: DataFrame, lexicon: DataFrame, sparsities: Sequence[int] = SUBSET_SPARSITIES
) -> DataFrame:
    """One row per document: its `document` key, `doc_id`, number of lexicon terms `n_terms` and `fingerprint`.

    The fingerprint joins hexadecimal signatures by dots: that of the whole lexicon, then one per subset from the
    densest on, empty if the document has no term in it. A text without lexicon terms is signed by all its terms
    instead, so that it still resembles near copies of that kind, and one without any term by its own hash. Null is
    the empty text, and repeated rows give one row.
    """
    terms = docs.select(
        document_key().alias("document"),
        xxhash64(text_or_empty()).alias("content"),
        "text",
    ).select("document", "content", explode(_distinct_terms()).alias("term"))
    marked = terms.join(
        broadcast_if_small(lexicon.select("term", lit(True).alias("listed"))),
        "term",
        "left",
    )
    code = when(col("term") != "", F.hash("term"))
    gathered = marked.groupBy("content", "document.doc_id", "document.text_hash").agg(
        collect_set(when(col("listed"), code)).alias("inside"),
        collect_set(when(col("listed").isNull(), code)).alias("outside"),
    )
    signed = when(size("inside") > 0, col("inside")).otherwise(col("outside"))
    pool = _sample_by_hash(col("codes"), -1, POOL_SPARSITY)
    sorted_terms = gathered.withColumn("codes", sort_array(signed)).withColumn(
        "pool", pool
    )
    whole = when(size("codes") > 0, xxhash64("codes")).otherwise(col("content"))
    densest_first = sorted((sparsity, seed) for seed, sparsity in enumerate(sparsities))
    subsets = [
        _subset_signature(col("codes"), col("pool"), seed, sparsity)
        for sparsity, seed in densest_first
    ]
    return sorted_terms.select(
        struct("doc_id", "text_hash").alias("document"),
        "doc_id",
        size("inside").cast("long").alias("n_terms"),
        lower(concat_ws(".", lpad(F.hex(whole), 16, "0"), *subsets)).alias(
            "fingerprint"
        ),
    )


def fingerprint_similarity(
    first: Column, second: Column, compared: int = COMPARED_SIGNATURES
) -> Column:
    """The share of equal signatures among the `compared` sparsest subsets in which either text has a term.

    Those hold only a term or two of the texts, so the share approaches that of their common terms.
    """
    agreement = zip_with(
        split(first, r"\."),
        split(second, r"\."),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    sparsest = F.slice(reverse(array_compact(agreement)), 1, compared)
    return let(
        sparsest, lambda votes: size(F.filter(votes, lambda vote: vote)) / size(votes)
    )


def _distinct_terms() -> Column:
    """Never empty: a text without terms gives the empty string."""
    return array_distinct(split(lower(text_or_empty()), TERM_SEPARATOR_PATTERN))


def _sample_by_hash(codes: Column, seed: int, sparsity: int) -> Column:
    return F.filter(codes, lambda code: F.hash(code, lit(seed)) % sparsity == 0)


def _subset_signature(codes: Column, pool: Column, seed: int, sparsity: int) -> Column:
    pooled = sparsity % POOL_SPARSITY**2 == 0
    members = (
        _sample_by_hash(pool, seed, sparsity // POOL_SPARSITY)
        if pooled
        else _sample_by_hash(codes, seed, sparsity)
    )
    return let(
        members,
        lambda chosen: when(
            size(chosen) > 0, F.hex(shiftrightunsigned(xxhash64(chosen), 32))
        ).otherwise(""),
    )
