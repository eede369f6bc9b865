"""Detect secrets with regex patterns and sliding-window entropy, using only DataFrame operations.

All logic is expressed as row-level expressions, so a scan needs no shuffle or grouping.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.columns import (
    in_blocks,
    let,
    named,
    exclusive_scan,
    text_or_empty,
    with_struct_fields,
)


class SecretPattern(NamedTuple):
    """A known secret format: `group` ends the match and needs at least `min_length` characters."""

    kind: str
    regex: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule: flags a run of ASCII `characters` if any `window` reaches `min_bits`."""

    kind: str
    characters: str
    window: int
    min_bits: float


# Credential assignments, cloud access key ids, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)

# About 99% of random windows over each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 20, 3.65),
)

# Identifier components. Digits may end a word or join exactly two pronounceable words, as in
# `word2vec`; more frequent alternation of letters and digits is typical of a lowercase key.
_PRONOUNCEABLE = r"(?![a-z]*?[b-df-hj-np-tv-xz]{5})[a-z]"
_NAME_PIECES = (
    r"[A-Z]?[a-z]{2,}+[0-9]{0,4}+(?![a-z])",
    rf"[A-Z]?{_PRONOUNCEABLE}{{2,}}+[0-9]{{1,4}}+{_PRONOUNCEABLE}{{3,}}+[0-9]{{0,4}}+(?![a-z])",
    r"[A-Z]{2,}+(?:[_-]|$)",
    r"v?[0-9]{1,8}+(?![A-Za-z])",
    r"[_-]",
)

# Known false positives among candidates and path segments: words, identifiers, UUIDs, integrity
# digests, placeholders and alphabets. Only the digest pattern can match across a slash.
ALLOW_LIST = (
    r"[A-Z]?[a-z+_-]+[0-9]{0,4}|[A-Z+_-]+[0-9]{0,4}",
    rf"(?:{'|'.join(_NAME_PIECES)}){{1,64}}+",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?=[^/]*+$)(?i:.*(?:example|placeholder|changeme|abcdefgh|0123456789).*)",
)

_ASCII_SIZE = 128


def scan_secrets(docs: DataFrame, *, text_col: str = "text", **rules) -> DataFrame:
    """Add a `secrets` column with the spans `find_secret_spans` detects in each text using `rules`.

    Null or empty text has no secrets. Every row is scanned in full, including duplicates. Other
    columns pass through, except an existing `secrets` column. Empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        F.struct(find_secret_spans(text_or_empty(text_col), **rules).alias("secrets")),
    )


def redact_secrets(
    docs: DataFrame, *, text_col: str = "text", mask: str = "[SECRET]", **rules
) -> DataFrame:
    """Replace each secret in the text with `mask`, merging overlapping or adjacent spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """
    text = named(text_col).cast("string")

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), mask)
        ).otherwise(text)

    return docs.withColumn(
        text_col, let(find_secret_spans(text_or_empty(text_col), **rules), redact)
    )


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in a text as `kind`, `start` and exclusive `end`, measured in code points.

    Each pattern yields its leftmost non-overlapping matches. The entropy scan treats runs of
    characters from any class as candidates, and drops those that match the allow list in full or
    in every path segment. In the rest, it reports single-class runs that contain a high-entropy
    window and are not covered by an earlier span. The allow list never suppresses a pattern match.
    Spans are sorted by start offset, then by rule order.

    A pattern's span covers its secret capture group, such as the value of an assignment. With
    `whole_matches`, it covers the entire match, including the credential name.
    """
    if not patterns or not classes:
        raise ValueError("a scan needs at least one pattern and one character class")
    kinds = F.lit([rule.kind for rule in (*patterns, *classes)])
    raw_spans = F.concat(
        _find_pattern_spans(text, patterns, whole_matches),
        _find_entropy_spans(text, classes, allow_list, len(patterns)),
    )

    def label_span(span: Column, prev_max_end: Column) -> Column:
        labeled = F.struct(kinds[span.rank].alias("kind"), span.start, span.end)
        return F.when((span.rank < len(patterns)) | (span.end > prev_max_end), labeled)

    spans = let(
        F.sort_array(raw_spans),
        lambda spans: F.zip_with(spans, _reach(spans), label_span),
    )
    return F.array_compact(spans).cast("array<struct<kind:string,start:int,end:int>>")


def max_window_entropy(value: Column, window: Column) -> Column:
    """Return the maximum Shannon entropy, in bits, over a sliding `window` of an ASCII string.

    The entropy is `log2(window) - mass / window`, where `mass` is the sum of `c * log2(c)` over the
    character counts. Each step changes two counts and updates `mass` incrementally. Returns null
    if the string is shorter than the window.
    """

    def xlog2x(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def update_count(state: Column, code: Column, delta: int) -> Column:
        count = state.counts[code]
        before = F.slice(state.counts, 1, code)
        after = F.slice(state.counts, code + 2, _ASCII_SIZE)
        counts = F.concat(before, F.array(count + delta), after)
        return _window_state(
            counts, state.mass + xlog2x(count + delta) - xlog2x(count), state.least
        )

    def compute_min_mass(codes: Column) -> Column:
        def slide_window(state: Column, right: Column) -> Column:
            def finalize_window(extended: Column) -> Column:
                updated = _window_state(
                    extended.counts,
                    extended.mass,
                    F.least(extended.least, extended.mass),
                )
                left = right - window + 1
                return F.when(
                    left >= 0, update_count(updated, codes[left], -1)
                ).otherwise(extended)

            return let(update_count(state, codes[right], 1), finalize_window)

        initial_state = (
            F.array_repeat(F.lit(0), _ASCII_SIZE),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        indices = F.transform(codes, lambda _, index: index)
        return F.aggregate(indices, _window_state(*initial_state), slide_window).least

    codes = F.transform(F.split(value, ""), lambda character: F.ascii(character))
    return F.log2(window) - let(codes, compute_min_mass) / window


def _window_state(counts: Column, mass: Column, min_mass: Column) -> Column:
    return F.struct(counts.alias("counts"), mass.alias("mass"), min_mass.alias("least"))


def _span(start: Column, rank: Column, value: Column) -> Column:
    end = start + F.length(value)
    return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))


def _rules_to_literal_array(rules: Sequence[NamedTuple]) -> Column:
    fields = (
        (F.lit(value).alias(name) for name, value in r._asdict().items()) for r in rules
    )
    return F.array(*(F.struct(*values) for values in fields))


def _find_matches(text: Column, regex: Column) -> Column:
    """Return each match's `value` and `start`, deriving offsets from the gaps between matches."""

    def locate_matches(matches: Column) -> Column:
        def attach_offsets(lengths: Column) -> Column:
            ends = F.zip_with(
                lengths, exclusive_scan(lengths, lambda a, b: a + b), lambda a, b: a + b
            )
            return F.zip_with(
                matches,
                ends,
                lambda v, end: F.struct(
                    v.alias("value"), (end - F.length(v)).alias("start")
                ),
            )

        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.when(F.size(matches) > 0, let(lengths, attach_offsets)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, regex, 0), locate_matches)


def _find_pattern_spans(
    text: Column, patterns: Sequence[SecretPattern], whole_matches: bool
) -> Column:
    def scan_pattern(pattern: Column, rank: Column) -> Column:
        def build_span(match: Column, secret: Column) -> Column:
            value = match.value if whole_matches else secret
            start = match.start + F.length(match.value) - F.length(value)
            return F.when(
                F.length(secret) >= pattern.min_length, _span(start, rank, value)
            )

        def matches_to_spans(matches: Column) -> Column:
            secrets = F.regexp_extract_all(text, pattern.regex, pattern.group)
            spans = F.filter(
                F.zip_with(matches, secrets, build_span), lambda span: span.isNotNull()
            )
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        return let(_find_matches(text, pattern.regex), matches_to_spans)

    return F.flatten(F.transform(_rules_to_literal_array(patterns), scan_pattern))


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rank_offset: int,
) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        def scan_char_class(char_class: Column, rank: Column) -> Column:
            regex = F.format_string(
                "[%s]{%d,}", char_class.characters, char_class.window
            )
            runs = F.filter(
                _find_matches(candidate.value, regex),
                lambda run: max_window_entropy(run.value, char_class.window)
                >= char_class.min_bits,
            )
            return F.transform(
                runs,
                lambda run: _span(
                    candidate.start + run.start, rank_offset + rank, run.value
                ),
            )

        return F.flatten(F.transform(_rules_to_literal_array(classes), scan_char_class))

    def is_allowed(value: Column) -> Column:
        return (value == "") | value.rlike(r"\A(?:" + "|".join(allow_list) + r")\z")

    def should_scan(candidate: Column) -> Column:
        return ~(
            is_allowed(candidate.value)
            | F.forall(F.split(candidate.value, "/"), is_allowed)
        )

    # List the characters individually so Java's regex engine uses a single table lookup.
    any_class_regex = re.compile(
        "|".join(f"[{char_class.characters}]" for char_class in classes)
    )
    characters = "".join(
        rf"\x{code:02x}"
        for code in range(_ASCII_SIZE)
        if any_class_regex.match(chr(code))
    )
    min_window = min(char_class.window for char_class in classes)
    candidates = _find_matches(
        text, F.lit(f"(?<![{characters}])[{characters}]{{{min_window},}}")
    )
    return F.flatten(F.transform(F.filter(candidates, should_scan), scan_candidate))


def _reach(spans: Column) -> Column:
    """For each of the sorted spans, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans.end, lambda a, b: F.greatest(a, b))


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted, possibly overlapping spans."""

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def slice_block(block: Column) -> Column:
        # Seeking to an offset scans the string, so each block slices from its own substring.
        start = block[0].start
        end = F.element_at(block, -1).end

        def extract_gaps(block_text: Column) -> Column:
            return F.transform(
                block, lambda g: block_text.substr(g.start - start + 1, g.end - g.start)
            )

        return let(text.substr(start + 1, end - start), extract_gaps)

    gaps = F.zip_with(_reach(spans), spans.start, build_gap)
    gaps = F.filter(gaps, lambda g, index: (index == 0) | (g.start < g.end))
    gaps = F.concat(gaps, F.array(build_gap(F.array_max(spans.end), F.length(text))))
    return F.flatten(F.transform(let(gaps, in_blocks), slice_block))
