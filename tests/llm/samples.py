"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = "ka lo mi ne ru sa ti vo ber gan hul pré".split()


def prose(seed: object, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return " ".join(sentences)


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_windows(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    """Return each document's words, dropping those covered by a window seen earlier in the corpus."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = words_of(texts[doc_id]), set()
        for start, window in enumerate(sliding_windows(words, width)):
            duplicate_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def cluster_by_jaccard(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity and return (id, shingle count, minimum id in component)."""
    tokens = {doc_id: words_of(lowercase_ascii(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(sliding_windows(words, min(width, len(words)) or 1))
        for doc_id, words in tokens.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations([doc_id for doc_id in texts if shingles[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if labels[a] != labels[b] and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            to_merge = {labels[a], labels[b]}
            labels = {
                doc_id: min(to_merge) if label in to_merge else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in texts)
