"""URL filtering with one bit-parallel automaton for all glob rules (Baeza-Yates and Gonnet, 1992).

Rules are matched against a URL's canonical form: its lower-cased host followed by its path. Every
position of every rule is one bit in an array of 64-bit words, so one shift and a few masks per
character advance all rules at once, and no rule can cause backtracking.
"""

import re
import sys
from collections.abc import Iterable, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import batch_udf, code_points, lengths_to_offsets
from shoptrail.llm.groups import sanitise_text

MAX_MASK_BYTES = 256_000_000
_STATE_WORDS = 1 << 17

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\[!?[^\]]+\]|\\.|.", re.DOTALL)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# A character set, represented as half-open [start, end) ranges of code points.
CharacterRanges = list[tuple[int, int]]
_ANY_CHARACTER: CharacterRanges = [(0, sys.maxunicode + 1)]


class Rule(NamedTuple):
    """A glob that must match the whole canonical URL, and the verdict to apply on a match.

    ``*`` matches any sequence without a slash, ``**`` any sequence, and ``?`` one character other
    than a slash. ``[a-z]`` and ``[!a-z]`` are character classes. Backslash is the escape character.
    """

    glob: str
    verdict: str
    name: str | None = None


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path) that match a path prefix on a host and its subdomains.

    Rules are named by host and path, and ordered so that the longest name takes precedence.
    """
    rules = []
    for verdict, host, path in sorted(sites, key=lambda site: -len(site[1] + site[2])):
        name = host.translate(_TO_LOWER) + path
        escaped = re.sub(r"[*?\[\\]", r"\\\g<0>", name)
        for suffix in ["**"] if path else ["", "/**"]:
            rules += [
                Rule(prefix + escaped + suffix, verdict, name) for prefix in ("", "*.")
            ]
    return rules


def _complement_ranges(excluded: CharacterRanges) -> CharacterRanges:
    complement, start = [], 0
    for low, high in sorted(excluded):
        complement.append((start, max(start, low)))
        start = max(start, high)
    return [*complement, (start, sys.maxunicode + 1)]


def _parse_character_ranges(token: str) -> CharacterRanges:
    """Return the code point ranges that a glob token matches."""
    if token.startswith("**"):
        return _ANY_CHARACTER
    if token in ("*", "?"):
        return _complement_ranges(_parse_character_ranges("/"))
    if len(token) <= 2:
        return [(ord(token[-1]), ord(token[-1]) + 1)]
    negated = token.startswith("[!") and len(token) > 3
    members = re.findall("(.)(?:-(.))?", token[1 + negated : -1], re.DOTALL)
    ranges = [(ord(first), ord(last or first) + 1) for first, last in members]
    return _complement_ranges(ranges) if negated else ranges


class GlobSet:
    """Globs compiled to Shift-And masks, each with a start bit and one bit per required character.

    A bit is set while the input so far matches the glob up to that position. Each character shifts
    a bit by one if the next position accepts it, and keeps the bit set if a star accepts it.
    """

    def __init__(self, globs: Sequence[str]):
        starts, ends, transitions, bit = [], [], [], 0
        for glob in globs:
            starts.append(bit)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                is_star = token.startswith("*")
                bit += not is_star
                transitions += [
                    (is_star, bit, span) for span in _parse_character_ranges(token)
                ]
            ends.append(bit)
            bit += 1

        # Characters that no glob distinguishes form an equivalence class and share masks.
        self._borders = np.unique(
            [0, *(bound for *_, span in transitions for bound in span)]
        )
        word_count = bit // 64 + 1
        if 16 * word_count * len(self._borders) > MAX_MASK_BYTES:
            raise ValueError(
                f"the masks of {len(globs)} globs exceed {MAX_MASK_BYTES} bytes"
            )
        self._moves, self._stays = np.zeros(
            (2, len(self._borders), word_count), np.uint64
        )
        for is_star, bit, span in transitions:
            masks = self._stays if is_star else self._moves
            masks[slice(*self._borders.searchsorted(span)), bit // 64] |= np.uint64(
                1 << bit % 64
            )
        self._start, self._accept = (
            np.packbits(
                np.isin(np.arange(64 * word_count), bits), bitorder="little"
            ).view("<u8")
            for bits in (starts, ends)
        )
        self._ends = np.array(ends, int)

    def _final_states(self, texts: list[str]) -> np.ndarray:
        """Run the automaton on a batch. Texts must be longest first so active ones form a prefix."""
        lengths = np.array([len(text) for text in texts])
        char_classes = (
            self._borders.searchsorted(code_points("".join(texts)), "right") - 1
        )
        starts = lengths_to_offsets(lengths)
        states = np.tile(self._start, (len(texts), 1))
        for step, active_count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:active_count]
            char_class = char_classes[starts[:active_count] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[char_class]
            state |= shifted & self._moves[char_class]
        return states

    def first_matches(self, texts: list[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        order = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), int)
        batch_size = max(_STATE_WORDS // len(self._start), 1)
        for rows in (
            order[i : i + batch_size] for i in range(0, len(order), batch_size)
        ):
            accepted = self._final_states([texts[row] for row in rows]) & self._accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            low_bit = 64 * word_index + np.bitwise_count((bits - 1) & ~bits)
            matches[rows] = np.where(
                bits != 0, self._ends.searchsorted(low_bit), len(self._ends)
            )
        return matches


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path between the first ``://`` and any ``?`` or ``#``.

    The host ends at the first slash, includes any port or user info, and has its ASCII letters
    lower-cased. Nothing is percent-decoded.
    """
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _match_first_rules(globs: GlobSet, outcomes: pa.Array, urls: pa.Array) -> pa.Array:
    return outcomes.take(globs.first_matches(urls.to_pylist()))


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add ``host`` and ``path``, and the first matching rule as ``rule``, ``verdict`` and ``glob``.

    Existing columns with those names are replaced. If no rule matches, ``verdict`` is ``default``
    and ``rule`` and ``glob`` are null. A URL that is null or lacks ``://`` has an empty host and
    path. URLs are never truncated, and rows are processed independently without a shuffle. Empty
    input returns an empty DataFrame.
    """
    rule_type = pa.struct([(name, pa.string()) for name in Rule._fields])
    outcomes = pa.array([*map(tuple, rules), (None, default, None)], rule_type)
    matcher = partial(
        _match_first_rules, GlobSet([rule.glob for rule in rules]), outcomes
    )
    match_udf = batch_udf(
        df.sparkSession, matcher, "glob string, verdict string, name string"
    )
    host, path = extract_host_and_path(sanitise_text(url_column))
    matched = match_udf(F.concat(host, path))
    rule_columns = {
        "rule": matched["name"],
        "verdict": matched["verdict"],
        "glob": matched["glob"],
    }
    return df.withColumns({"host": host, "path": path, **rule_columns})
