"""Separate a message's original text from text quoted with ``>`` markers."""

import re
import unicodedata
from collections import Counter
from itertools import groupby

import xxhash

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
# Attribution lines that email clients add before a quote, in English, French, German and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb\b.{0,200}|escribió) ?:\s*$"
)
_PASSAGE_END = re.compile(r"(?<=[.!?。])\s|\n[ \t\r]*\n")
_CODE_FENCE = "```"


def own_text(message: str) -> str:
    """Return the message with quoted text and attribution lines removed."""
    return "\n".join(
        line for level, line in _parse_quote_levels(message) if level == 0
    ).strip()


def passages(message: str) -> list[tuple[int, int, int]]:
    """Return the quote level, hash and total character count of each distinct sentence.

    Unquoted text has level 0. Hashes ignore case, Unicode normalization form and line wrapping.
    """
    char_counts = Counter()
    for level, lines in groupby(
        _parse_quote_levels(message), key=lambda parsed_line: parsed_line[0]
    ):
        text = unicodedata.normalize(
            "NFKC", "\n".join(line for _, line in lines)
        ).casefold()
        for sentence in _PASSAGE_END.split(text):
            if passage := " ".join(sentence.split()):
                char_counts[
                    level, xxhash.xxh3_64_intdigest(passage.encode()) >> 1
                ] += len(passage)
    return [(*passage, n) for passage, n in char_counts.items()]


def passages_and_wholes(message: str) -> list[tuple[int, int, int]]:
    """Return the ``passages`` plus one combined hash per quote level, with character count 0."""
    sentences = passages(message)
    level_hashes = Counter()
    for level, sentence_hash, _ in sentences:
        level_hashes[level] ^= sentence_hash
    # The bitwise complement is negative, so it cannot collide with a sentence hash.
    return sentences + [
        (level, ~level_hash, 0) for level, level_hash in level_hashes.items()
    ]


def _parse_quote_levels(message: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content. Quote markers in fenced code are not parsed."""
    lines = []
    last_nonblank_index = None
    in_code_block = False
    for line in message.split("\n"):
        in_code_block ^= line.startswith(_CODE_FENCE)
        prefix = "" if in_code_block else _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if content.strip():
            if last_nonblank_index is not None:
                prev_level, prev_content = lines[last_nonblank_index]
                if prev_level < level and _ATTRIBUTION.search(prev_content):
                    del lines[last_nonblank_index]
            last_nonblank_index = len(lines)
        lines.append((level, content))
    return lines
