"""Detect credentials in text with regex patterns and character-level Markov models, using only Spark built-ins."""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    inline,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from pithead.llm.documents import text_or_empty
from pithead.llm.expressions import let, literal_array, running_totals

# Known formats: a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
MIN_ASSIGNED_VALUE_LENGTH = 8
FORMAT_KINDS = ("assign", "access", "hex")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
PLAIN_WORD_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,19}+(?![A-Za-z0-9])"

# Interpolation weights for the character-level, class-level and uniform transition probabilities.
CHARACTER_WEIGHT = 0.69
CLASS_WEIGHT = 0.3
UNIFORM_WEIGHT = 0.01


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per character bigram: ln P(second | first) in random strings minus that in identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both Markov chains to all rows of `sample` and `is_random`; rows with a null are ignored.

        Only bigram counts are collected to the driver, at most 66 x 66 per label. With no samples, the two
        chains are identical and nothing is flagged.
        """
        bigrams = samples.dropna(subset="is_random").select(
            "is_random", explode(_extract_bigrams(col("sample"))).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        random_probs = _estimate_transition_probs(counts[True])
        identifier_probs = _estimate_transition_probs(counts[False])
        return cls(
            tuple(
                round(math.log(p / q), 4)
                for p, q in zip(random_probs, identifier_probs)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, random string versus identifier, in nats."""

        def add_log_ratio(acc: Column, bigram: Column) -> Column:
            first, second = (
                position(substring(bigram, index, 1), lit(ALPHABET)) - 1
                for index in (1, 2)
            )
            return acc + get(
                literal_array(self.log_ratios, "double"), first * len(ALPHABET) + second
            )

        return aggregate(_extract_bigrams(token), lit(0.0), add_log_ratio)


def build_labelled_samples(docs: DataFrame) -> DataFrame:
    """Generate synthetic training rows (`sample`, `is_random`) for a corpus with no hand-labelled data.

    Each distinct plain word yields one negative sample, the word formatted as a source code identifier, and one
    positive sample, its digest in an encoding commonly used for keys.
    """
    words = array_distinct(
        regexp_extract_all(text_or_empty(), lit(PLAIN_WORD_PATTERN), 0)
    )
    word = col("word")
    hash_bucket = pmod(F.hash("word"), lit(1000))
    lower = F.lower(word)
    upper = F.upper(word)
    capitalized = initcap(word)
    digest = sha1(word)
    base64 = F.base64(unhex(digest))
    identifiers = [
        word,
        concat(lower, capitalized),
        concat(capitalized, capitalized),
        concat_ws("_", lower, lower),
        concat_ws("_", upper, upper),
        concat_ws("-", lower, hash_bucket, lower),
        concat_ws("/", lower, concat(lower, hash_bucket)),
    ]
    synthetic_keys = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        F.upper(translate(base64, "+/", "")),
    ]
    samples = [
        struct(
            elt(hash_bucket % len(variants) + 1, *variants).alias("sample"),
            lit(is_random).alias("is_random"),
        )
        for variants, is_random in ((identifiers, False), (synthetic_keys, True))
    ]
    return (
        docs.select(explode(words).alias("word"))
        .distinct()
        .select(inline(array(*samples)))
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add or replace `secrets`, an array of (`start`, `end`, `kind`, `score`) spans ordered by start and kind.

    Offsets are in code points and `end` is exclusive. Each known format yields its leftmost non-overlapping
    matches, with a null score. The model adds spans of kind `random` for tokens that have 16 or more characters,
    contain a letter and score at least `min_log_ratio`. Within a known-format match, such a span distinguishes a
    real key from a placeholder. A null or empty text has no spans. No shuffle is required.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    format_spans = concat(
        _spans(
            F.filter(_extract_matches(ASSIGNMENT_PATTERN), has_long_value), "assign"
        ),
        _spans(_extract_matches(ACCESS_KEY_PATTERN), "access"),
        _spans(_extract_matches(HEX_PATTERN), "hex"),
    )
    candidates = F.filter(
        _extract_matches(CANDIDATE_PATTERN),
        lambda match: match["text"].rlike("[A-Za-z]"),
    )
    scored_spans = _spans(candidates, "random", model.log_likelihood_ratio)
    secrets = sort_array(
        concat(
            format_spans,
            F.filter(scored_spans, lambda span: span["score"] >= min_log_ratio),
        )
    )
    return docs.withColumn(
        "secrets", transform(secrets, lambda span: span.dropFields("rank"))
    )


def _extract_matches(pattern: str) -> Column:
    """Return the `text` and `end` offset of each regex match.

    Spark does not expose match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """
    text = text_or_empty()

    def add_end_offsets(match_texts: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_texts))
        ends = let(
            zip_with(gaps, match_texts, lambda gap, match: length(gap) + length(match)),
            running_totals,
        )
        matches = zip_with(
            match_texts,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        return when(size(match_texts) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _spans(
    matches: Column, kind: str, score_fn: Callable[[Column], Column] | None = None
) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - length(match["text"])).alias("start"),
            lit((*FORMAT_KINDS, "random").index(kind)).alias("rank"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            (score_fn(match["text"]) if score_fn else lit(None).cast("double")).alias(
                "score"
            ),
        ),
    )


def _extract_bigrams(token: Column) -> Column:
    return regexp_extract_all(token, lit(f"(?=([{ALPHABET}]{{2}}))"), 1)


def _estimate_transition_probs(bigram_counts: Counter) -> list[float]:
    """Estimate P(second | first) for every bigram in the alphabet, interpolated with a character-class model."""
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_totals = Counter()
    class_bigram_counts = Counter()
    for (first, second), count in bigram_counts.items():
        char_totals[first] += count
        class_totals[char_to_class[first]] += count
        class_bigram_counts[char_to_class[first], char_to_class[second]] += count

    def estimate_prob(first: str, second: str) -> float:
        source = char_to_class[first]
        target = char_to_class[second]
        class_prob = (class_bigram_counts[source, target] / len(target) + 1) / (
            class_totals[source] + len(ALPHABET)
        )
        char_prob = (bigram_counts[first + second] + class_prob) / (
            char_totals[first] + 1
        )
        return (
            CHARACTER_WEIGHT * char_prob
            + CLASS_WEIGHT * class_prob
            + UNIFORM_WEIGHT / len(ALPHABET)
        )

    return [estimate_prob(first, second) for first in ALPHABET for second in ALPHABET]
