"""What the operators must return, in the plainest Python."""

import base64
import hashlib
import re
import struct
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def token_digests(tokenizer, text: str | None) -> tuple:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(decoded)


def remove_repeated_bytes(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """The removed runs and the kept bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(window)
        kept = bytes(byte for byte, gone in zip(data, covered, strict=True) if not gone)
        results.append(([run.span() for run in re.finditer(b"\1+", covered)], kept))
    return results


def base_measures(text: str | None) -> tuple:
    """Words, their characters, symbols, duplicate lines, repeat words, and the base verdict."""
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(triples)
    repeated = {
        at + step
        for at, it in enumerate(triples)
        if counts[it] > 1
        for step in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    )
    shingles = [words[at : at + 3] for at in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(it).encode(), 42) for it in shingles], np.uint64
    )
    votes = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def label_connected_components(fingerprints: list[int], distance: int = 3) -> list[int]:
    """For each fingerprint, the least index that links lead to."""
    prints = np.array(fingerprints, np.uint64)
    least = np.full(len(fingerprints), -1)
    for root in range(len(prints)):
        pending = [root] if least[root] < 0 else []
        while pending:
            near = np.bitwise_count(prints ^ prints[pending.pop()]) <= distance
            found = np.flatnonzero(near & (least < 0))
            least[found] = root
            pending.extend(found)
    return least.tolist()


def archive_records(pages: list[tuple[int, str | None]]) -> list[tuple]:
    """Id, size, digest, type and original of the record of each id and html."""
    payloads = {page_id: (html or "").encode() for page_id, html in sorted(pages)}
    response = {payload: page_id for page_id, payload in payloads.items()}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response[payload] == page_id
            else ("revisit", response[payload])
        )
        for page_id, payload in payloads.items()
    ]


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value: str) -> bool:
        backwards = digits(value)[::-1]
        total = sum(backwards[::2]) + sum(
            sum(divmod(2 * it, 10)) for it in backwards[1::2]
        )
        return 14 <= len(backwards) <= 19 and total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, passes) in rules.items()
        for match in re.finditer(pattern, text or "")
        if passes(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def overlaps(text: str | None, item: str | None) -> bool:
    """Whether 13 tokens agree but for two, or an item of 7 to 12 tokens occurs as it is."""
    words, wanted = (
        re.findall(r"[^\W_]+", (each or "").lower()) for each in (text, item)
    )
    window = min(13, len(wanted))
    tolerated = 2 if window == 13 else 0
    return window >= 7 and any(
        sum(words[at + step] != wanted[start + step] for step in range(window))
        <= tolerated
        for at in range(len(words) - window + 1)
        for start in range(len(wanted) - window + 1)
    )


def find_all_overlaps(
    text: str | None, items: list[str]
) -> list[tuple[int, int, int, int]]:
    """Item, start, end and matched tokens, if each window counts for every place that it fits."""
    words, *wanted = (
        re.findall(r"[^\W_]+", (each or "").lower()) for each in (text, *items)
    )

    def fits(at: int):
        for number, item in enumerate(wanted):
            window = min(13, len(item))
            for start in (
                range(len(item) - window + 1) if 7 <= window <= len(words) - at else ()
            ):
                same = {
                    at + n for n in range(window) if words[at + n] == item[start + n]
                }
                if len(same) >= (11 if window == 13 else window):
                    yield (number, at - start), at + window, same

    found = {}
    for at in range(len(words)):
        for alignment, end, same in fits(at):
            start, _, matched = found.get(alignment, (at, end, set()))
            found[alignment] = start, end, matched | same
    distinct = {
        (item, start, end, len(same)) for (item, _), (start, end, same) in found.items()
    }
    return sorted(distinct)
