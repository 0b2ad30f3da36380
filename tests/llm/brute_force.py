"""Unoptimized reference implementations of the operators in plain Python."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable

import xxhash


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
        ),
        2,
    )


def cluster_by_hamming_distance(
    values: Iterable[int], max_distance: int
) -> list[set[int]]:
    """Return the connected components of the graph linking 64-bit values within Hamming distance ``max_distance``."""
    unvisited, clusters = set(values), []
    while unvisited:
        cluster = [unvisited.pop()]
        for value in cluster:
            neighbors = {
                other
                for other in unvisited
                if ((value ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters.append(set(cluster))
    return clusters


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    result = []
    for cluster in cluster_by_hamming_distance(
        (fingerprint for _, fingerprint in fingerprints), 4
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    return result


def compute_quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def find_license_names(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    names = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (i, label)
        for label, name in names.items()
        for i in range(len(words))
        if words[i : i + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)]
        for text in encoded
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    result = []
    for text, hashes in zip(encoded, hashes_per_text):
        removal_mask = bytearray(len(text))
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + min_length] = b"x" * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining_bytes,
            )
        )
    return result


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_verbatim_matches(text: str | None, items: list[tuple]) -> list[int]:
    """Return the ids of items with at least five words that appear verbatim in the text after normalization."""

    def normalize(passage: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (passage or '').lower()))} "

    normalized_text = normalize(text)
    return sorted(
        {
            item_id
            for item_id, item in items
            if len(normalize(item).split()) >= 5 and normalize(item) in normalized_text
        }
    )


def leaks(
    texts: list[list[str]], items: list[list[str]], min_similarity: float
) -> list[tuple[int, int, float]]:
    """Return (text index, item index, similarity) for each pair whose best window reaches ``min_similarity``."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def sum_weights(shingle_counts: Counter) -> float:
        return math.fsum(
            1 / math.log2(1 + item_frequency[shingle])
            for shingle in shingle_counts.elements()
        )

    item_frequency = Counter(
        shingle for words in set(map(tuple, items)) for shingle in count_shingles(words)
    )
    candidates = []
    for item_index, item in enumerate(items):
        item_shingles, window_size = count_shingles(item), len(item) + 2 * (
            len(item) // 10
        )
        for text_index, words in enumerate(texts):
            if item_shingles & count_shingles(words):
                max_overlap = max(
                    sum_weights(
                        item_shingles & count_shingles(words[i : i + window_size])
                    )
                    for i in range(len(words))
                )
                candidates.append(
                    (text_index, item_index, max_overlap / sum_weights(item_shingles))
                )
    return [candidate for candidate in candidates if candidate[2] >= min_similarity]
