"""Array expressions with near-linear cost in the text length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    expr,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return get(transform(array(value), lambda x: body(x)), 0)


def literal_array(values: Sequence[float], element_type: str = "bigint") -> Column:
    """Build a numeric array literal with a single JVM call rather than one per element."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<{element_type}>)")


def count_at_most(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values <= `key` by binary search. `sorted_values` must be ascending. A null key returns 0."""
    values = literal_array(sorted_values)
    steps = literal_array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(values, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - offset), lit(0)),
        )

    passes = sequence(lit(0), ceil(log2(size(numbers) + 1)))
    return aggregate(passes, numbers, add_shifted)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` without `spans`, which are sorted, disjoint [`start`, `end`) byte ranges."""

    def concat_gaps(text_bytes: Column, byte_spans: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = coalesce(get(byte_spans, index - 1)["end"], lit(0))
            end = coalesce(get(byte_spans, index)["start"], length(text_bytes))
            return substring(text_bytes, start + 1, end - start).cast("string")

        return array_join(
            transform(sequence(lit(0), size(byte_spans)), get_gap_before), ""
        ).cast("binary")

    return let(
        text.cast("binary"),
        lambda text_bytes: let(spans, lambda ranges: concat_gaps(text_bytes, ranges)),
    )
