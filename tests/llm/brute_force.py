"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle

from tokenizers import Tokenizer

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = whitespace_tokens(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def near_duplicate_components(
    texts: dict[int, str], width: int, threshold_pct: int
) -> dict[int, int]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    return connected_components(sets, edges)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def benchmark_hits(
    text: str | None, items: list[tuple], window: int = 13
) -> tuple[int, int, list[str]]:
    """Return the text's word count, its contaminated word count and the matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(len(item), window)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for i in range(len(words) if item else 0):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


def source_targets(
    sizes: Counter, weights=(5, 2, 1), volume=Fraction(3, 2), max_repeats=2
) -> dict:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    uncapped = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while uncapped:
        scale = (volume * sizes.total() - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = [
            source
            for source, weight in uncapped.items()
            if scale * weight > max_repeats * sizes[source]
        ]
        if not capped:
            return targets | {
                source: float(scale * weight) for source, weight in uncapped.items()
            }
        for source in capped:
            targets[source] = max_repeats * sizes[source]
            del uncapped[source]
    return targets


def _digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PERSONAL_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}


def pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    """Return valid match spans. Very long single-character runs are blanked to avoid hours of regex backtracking."""
    text = (
        re.sub(r"(\w)\1{9999,}", lambda run: " " * len(run[0]), text or "")
        if "ip" in patterns
        else text or ""
    )
    spans = []
    for kind, (regex, is_valid) in patterns.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(regex, text)
            if is_valid(match)
        ]
    return sorted(spans, key=lambda span: span[1])


def span_summary(text: str | None, patterns: dict) -> tuple:
    spans = pattern_spans(text, patterns)
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in patterns), sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )


def token_summary(tokenizer: Tokenizer, text: str | None) -> tuple[int, int]:
    """Return the count and CRC32 checksum of the text's token IDs, including the EOS token (ID 1)."""
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    return len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
