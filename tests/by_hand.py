"""Naive reference implementations of normalization and winnowing, without regexes or array functions."""

from collections import Counter

from tests.comparing import fetch_sql_rows

_UINT32_MASK = 0xFFFFFFFF


def _find_quoted_end(text: str, start: int, delimiter: str) -> int | None:
    pos = start + len(delimiter)
    while pos < len(text) and text[pos] != delimiter[0]:
        if text[pos] == "\\" and text[pos + 1 : pos + 2] in ("", "\n"):
            return None
        pos += 2 if text[pos] == "\\" else 1
    return pos + len(delimiter) if text.startswith(delimiter, pos) else None


def _find_span_end(text: str, start: int) -> int | None:
    for delimiter in ('""', "'"):
        if text.startswith(delimiter, start):
            return _find_quoted_end(text, start, delimiter)
    if text.startswith("//", start):
        return (text + "\n").index("\n", start)
    if text.startswith("/*", start) and (close_pos := text.find("*/", start + 2)) >= 0:
        return close_pos + 2
    return None


def normalize(content: str) -> str:
    output_chars, pos = [], 0
    while pos < len(content):
        if end := _find_span_end(content, pos):
            pos = end
            continue
        character = " " if content[pos].isspace() else content[pos]
        if character != " " or output_chars[-1:] != [" "]:
            output_chars.append(character)
        pos += 1
    return "".join(output_chars)


def murmur3(gram: str, seed: int = 42) -> int:
    def rotate_left(word, bits):
        return (word << bits | word >> 32 - bits) & _UINT32_MASK

    data = gram.encode()
    aligned_length = len(data) // 4 * 4
    blocks = [
        int.from_bytes(data[offset : offset + 4], "little")
        for offset in range(0, aligned_length, 4)
    ]
    blocks += [
        (byte - 256 if byte > 127 else byte) & _UINT32_MASK
        for byte in data[aligned_length:]
    ]
    state = seed
    for block in blocks:
        state ^= (
            rotate_left(block * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593
            & _UINT32_MASK
        )
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return state - (state >> 31 << 32)


def wide_hash(gram: str) -> int:
    return (murmur3(gram) << 32) + murmur3(gram, 43)


def fingerprints(
    text: str, k: int = 10, w: int = 10, hash_of=murmur3
) -> set[tuple[int, int]]:
    """Return the winnowing fingerprints of `text` as (position, hash) pairs."""
    if not text:
        return set()
    hashes = [hash_of(text[pos : pos + k]) for pos in range(max(1, len(text) - k + 1))]
    windows = (
        range(len(hashes))[pos : pos + w] for pos in range(max(1, len(hashes) - w + 1))
    )
    selected_positions = (
        min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows
    )
    return {(pos, hashes[pos]) for pos in selected_positions}


def read_normalized_files(data_dir: str) -> dict[str, str]:
    files = fetch_sql_rows("SELECT path, content FROM source_files", data_dir)
    return {path: normalize(content) for path, content in files}


def count_fingerprints_by_file(data_dir: str, hash_of=murmur3) -> dict[str, Counter]:
    texts = read_normalized_files(data_dir)
    return {
        path: Counter(h for _, h in fingerprints(text, hash_of=hash_of))
        for path, text in texts.items()
    }
