"""Brute-force reference implementations of the operators, written for simplicity rather than scale."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def find_true_runs(flags):
    """Return the (start, end) of each maximal run of true values."""
    runs, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        runs += [(start, end)] * bool(flag)
        start = end
    return runs


def simhash(text, shingle_words=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return all key pairs whose 64-bit fingerprints have a Hamming distance of at most `max_distance`."""
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]


def without_frequent_lines(texts, min_documents, min_length=1):
    """Remove frequent lines and return (line count, dropped line count, cleaned text) for each text."""

    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(
        key
        for lines in doc_lines
        for key in set(map(normalize, lines))
        if len(key) >= min_length
    )
    cleaned_docs = [
        [line for line in lines if doc_freqs[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (len(lines), len(lines) - len(cleaned), "\n".join(cleaned))
        for lines, cleaned in zip(doc_lines, cleaned_docs)
    ]


def contamination(texts, items, window_words=13):
    """Return (word count, matched word count, sorted item IDs) for each text, given benchmark (ID, text) pairs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            ngram_index[words[start : start + window_words]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return results


def remove_duplicate_substrings(texts, window_bytes):
    """Return (removed byte ranges, remaining bytes) for each text. `texts` must be ordered earliest first."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_bytes + 1):
            if content[start : start + window_bytes] in seen:
                duplicate_mask[start : start + window_bytes] = b"\1" * window_bytes
            seen.add(content[start : start + window_bytes])
        results.append(
            (
                find_true_runs(duplicate_mask),
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def find_secrets_by_pattern(text):
    """Return (kind, start, end) for each match of a known secret pattern."""
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """Reference byte-level Kneser-Ney language model, implemented with dictionaries and recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts, self.after = {}, defaultdict(list)
        for length, counts in self.counts.items():
            self.discounts[length] = [
                0,
                *(
                    self.discount(Counter(counts.values()), count)
                    for count in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]].append(count)

    def grams(self, text):
        symbols = b"".join(
            bytes([0xF5 + repeat_index % 9]) if repeat_index else word.encode()
            for _, run in groupby(re.split(r"(?<=\S)(?= )", text or ""))
            for repeat_index, word in enumerate(run)
        )
        padded = b"\xff" * (self.order - 1) + re.sub(rb"\d", b"0", symbols) + b"\xfe"
        return [padded[start : start + self.order] for start in range(len(symbols) + 1)]

    @staticmethod
    def discount(count_freqs, count):
        if not count_freqs[count] or not count_freqs[1] + count_freqs[2]:
            return count / 2
        estimate = (
            count
            - (count + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[count + 1]
            / count_freqs[count]
        )
        return estimate if estimate > 1e-9 else count / 2

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        if not (successor_counts := self.after.get(ngram[:-1])):
            return self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(successor_counts)

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )
