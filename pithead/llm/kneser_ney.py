"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language, stored in Spark tables.

The models are byte-level, so they need no tokenizer and have no out-of-vocabulary words. An n-gram is packed into an
integer with the predicted byte least significant. A context has at most 256 continuations and a suffix at most 256
extensions, so the joins and windows here cannot have hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    element_at,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
)

from pithead.llm.scratch import materialize_to_scratch
from pithead.operators.joins import broadcast_if_small

SYMBOLS = 256
MAX_ORDER = 7


@dataclass(frozen=True)
class KneserNeyModel:
    """Per-language byte n-gram models.

    `grams` has one row per `lang`, length `n` and observed `gram`, with its discounted probability (`share`) and
    its context's `backoff` weight.
    """

    grams: DataFrame
    order: int

    @classmethod
    def from_counts(cls, counts: DataFrame, order: int) -> "KneserNeyModel":
        """Estimate the models from partial `count` values for each `lang` and `gram` of length `order`."""
        gram_counts = materialize_to_scratch(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            "gram-counts",
        )
        continuation_counts = (
            _expand_suffixes(gram_counts, order)
            .filter(col("n") > 1)
            .select(
                "lang", (col("n") - 1).alias("n"), _suffix(col("n") - 1).alias("gram")
            )
            .groupBy("lang", "n", "gram")
            .count()
        )
        adjusted_counts = materialize_to_scratch(
            gram_counts.withColumn("n", lit(order)).unionByName(continuation_counts),
            "adjusted-counts",
        )
        discounts = broadcast_if_small(
            materialize_to_scratch(_estimate_discounts(adjusted_counts), "discounts")
        )

        context_window = Window.partitionBy("lang", "n", _context())
        discount = element_at("discounts", least("count", lit(3)).cast("int"))
        context_total = F.sum("count").over(context_window)
        grams = adjusted_counts.join(discounts, ["lang", "n"]).select(
            "lang",
            "n",
            "gram",
            ((col("count") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
        return cls(materialize_to_scratch(grams, "language-model"), order)

    def probabilities(self, query_grams: DataFrame) -> DataFrame:
        """Compute the `probability` of each distinct `lang` and highest-order `gram` in `query_grams`.

        Uses one join per n-gram order. A language with no training text gets the uniform distribution.
        """
        backoffs = self.grams.groupBy("lang", "n", _context().alias("context")).agg(
            F.max("backoff").alias("backoff")
        )
        terms = materialize_to_scratch(
            _expand_suffixes(query_grams.select("lang", "gram").distinct(), self.order)
            .join(self.grams.drop("backoff"), ["lang", "n", "gram"], "left")
            .withColumn("context", _context())
            .join(backoffs, ["lang", "n", "context"], "left")
            .fillna({"share": 0.0, "backoff": 1.0})
            .drop("context"),
            "interpolation-terms",
        )
        interpolated = col("share") + col("backoff") * col("shorter")
        current_order = terms.filter(col("n") == 1).withColumn(
            "shorter", lit(1 / SYMBOLS)
        )
        for n in range(2, self.order + 1):
            lower_order = current_order.select(
                "lang", col("gram").alias("suffix"), interpolated.alias("shorter")
            )
            grams = terms.filter(col("n") == n).withColumn(
                "suffix", _suffix(lit(n - 1))
            )
            current_order = grams.join(lower_order, ["lang", "suffix"])
        return current_order.select("lang", "gram", interpolated.alias("probability"))


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to 0.5, 1 and 1.5 if undefined or out of range.

    Discounts are rounded down to multiples of 2^-30 so that their sums do not depend on row order.
    """
    count_freqs = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    discounts = []
    for count in (1, 2, 3):
        estimate = (
            floor(
                (
                    count
                    - (count + 1)
                    * ratio
                    * try_divide(count_freqs[count + 1], count_freqs[count])
                )
                * 2**30
            )
            / 2**30
        )
        discounts.append(when(estimate > 0, estimate).otherwise(count / 2))
    return adjusted_counts.groupBy("lang", "n").agg(
        array(*discounts).alias("discounts")
    )


def _expand_suffixes(grams: DataFrame, order: int) -> DataFrame:
    exploded = grams.select(
        "lang", "gram", explode(sequence(lit(1), lit(order))).alias("n")
    )
    return exploded.select("lang", "n", _suffix(col("n")).alias("gram")).distinct()


def _suffix(length: Column) -> Column:
    return col("gram") % call_function("shiftleft", lit(1).cast("long"), 8 * length)


def _context() -> Column:
    return shiftright("gram", 8)
