"""Naive reference implementations of the corpus operators. Texts are passed as ``{doc_id: text}``."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def deduplicate_lines(texts: dict) -> dict[int, list[str]]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    first_doc_by_line = {}
    return {
        doc_id: [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_doc_by_line.setdefault(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def quality_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def near_duplicate_components(texts: dict, shingle_size: int) -> dict[int, int]:
    """Map each document to the lowest ID in its near-duplicate cluster, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    adjacency = defaultdict(list)
    for a, b in combinations(shingle_sets, 2):
        smaller, larger = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            smaller
            and 5 * smaller >= 4 * larger
            and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (smaller + larger)
        ):
            adjacency[a].append(b)
            adjacency[b].append(a)
    components = {}
    for root_id in sorted(texts):
        frontier = [root_id]
        while frontier:
            if (doc_id := frontier.pop()) not in components:
                components[doc_id] = root_id
                frontier += adjacency[doc_id]
    return components
