"""Detect and redact credentials using only Spark SQL functions, with no shuffle.

Regex patterns detect well-known secret formats. Other secrets are detected by sliding a window over
each long run of a single character class: the run is flagged if any window's Shannon entropy is as
high as that of random characters. An allow-list suppresses high-entropy false positives.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortline.functions.expressions import text as literal
from cohortline.llm.arrays import let, exclusive_prefix_sums
from cohortline.llm.frames import VALID_TEXT, texts, with_text

_NO_SPANS = "CAST(array() AS array<struct<start: bigint, rank: int, end: bigint, kind: string>>)"
_UNIT = 1 << 32
"""Fixed-point scale for entropy sums, so rounding errors don't accumulate as the window slides."""


@dataclass(frozen=True)
class Pattern:
    """A known secret format: capture ``group`` of ``regex``, at least ``min_length`` long.

    The capture group must end where the match ends.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, with a window size and a per-character entropy threshold."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        """Regex matching candidates: runs of the alphabet that are at least one window long."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=2.9),
    CharacterClass(
        "entropy_base36", string.ascii_uppercase + string.digits, 20, min_bits=3.3
    ),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
)

# Known false positives: plain words, including camel case, paths and identifiers; plain numbers;
# UUIDs; sequential letters or digits; and documentation placeholders.
ALLOW_LIST = (
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,4}+(?:[/_-]++|$))++$",
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+[/_-]?)++$",
    r"^[0-9]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme",
)


@dataclass(frozen=True)
class Scanner:
    """Secret detection rules. The allow-list applies to entropy findings only.

    By default, a pattern's span covers its capture group, which is the part to redact. With
    ``whole_matches`` it covers the entire match, such as an assignment including the variable name.
    This option does not affect which matches are reported.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> str:
        """Build SQL for an array of the secrets in ``text``, with ``kind``, ``start`` and ``end``.

        Offsets are zero-based code point positions with an exclusive end. Spans are sorted by
        start, then by kind in the scanner's order. Null text is treated as empty. Every pattern
        match is reported. A run flagged by several character classes is reported for the first.
        """
        pattern_spans = [
            self._known(pattern, rank) for rank, pattern in enumerate(self.patterns)
        ]
        entropy_spans = [
            self._random(char_class, len(pattern_spans) + rank)
            for rank, char_class in enumerate(self.classes)
        ]
        by_extent = "transform(_all, _s -> struct(_s.start, _s.end, _s.rank, _s.kind))"
        should_keep = (
            f"_i = 0 OR _sorted[_i - 1].rank < {len(pattern_spans)}"
            " OR _s.start <> _sorted[_i - 1].start OR _s.end <> _sorted[_i - 1].end"
        )
        deduped = let(
            "_sorted",
            f"sort_array({by_extent})",
            f"filter(_sorted, (_s, _i) -> {should_keep})",
        )
        by_start = (
            f"transform({deduped}, _s -> struct(_s.start, _s.rank, _s.end, _s.kind))"
        )
        sorted_spans = f"transform(sort_array({by_start}), _s -> struct(_s.kind, _s.start, _s.end))"
        all_spans = f"concat({', '.join([_NO_SPANS, *pattern_spans, *entropy_spans])})"
        return let(
            "_text", f"coalesce({text}, '')", let("_all", all_spans, sorted_spans)
        )

    def _known(self, pattern: Pattern, rank: int) -> str:
        group_length = (
            f"length(regexp_extract(_match, {literal(pattern.regex)}, {pattern.group}))"
        )
        span_length = "length(_match)" if self.whole_matches else "_n"
        secret_length = let(
            "_n", group_length, f"if(_n >= {pattern.min_length}, {span_length}, 0)"
        )
        return _match_spans(pattern.regex, secret_length, pattern.kind, rank)

    def _random(self, character_class: CharacterClass, rank: int) -> str:
        is_allowed = " OR ".join(
            f"_match RLIKE {literal(regex)}" for regex in self.allow_list
        )
        is_secret = f"NOT ({is_allowed or 'false'}) AND {has_high_entropy('_match', character_class)}"
        secret_length = f"if({is_secret}, length(_match), 0)"
        return _match_spans(
            character_class.regex, secret_length, character_class.kind, rank
        )


def _match_spans(regex: str, secret_length: str, kind: str, rank: int) -> str:
    """Build SQL for spans of the last ``secret_length`` characters of each ``_match`` in ``_text``.

    Spark has no function that returns all match offsets, so they are derived from the lengths of
    the matches and the gaps between them. Gaps are only measured for texts that contain a secret.
    """
    gaps = f"split(_text, {literal(regex)})"
    strides = f"zip_with({gaps}, _matches, (_gap, _m) -> length(_gap) + coalesce(length(_m), 0))"
    span = (
        f"named_struct('start', _ends[_i + 1] - _length, 'rank', {rank},"
        f" 'end', _ends[_i + 1], 'kind', {literal(kind)})"
    )
    spans = (
        f"filter(transform(_lengths, (_length, _i) -> {span}), _s -> _s.start < _s.end)"
    )
    with_offsets = let("_ends", exclusive_prefix_sums(strides), spans)
    spans_or_empty = f"if(array_max(_lengths) > 0, {with_offsets}, {_NO_SPANS})"
    with_lengths = let(
        "_lengths", f"transform(_matches, _match -> {secret_length})", spans_or_empty
    )
    return let(
        "_matches", f"regexp_extract_all(_text, {literal(regex)}, 0)", with_lengths
    )


def has_high_entropy(candidate: str, character_class: CharacterClass) -> str:
    """Build a SQL predicate for whether any window of ``candidate`` meets the entropy threshold.

    The candidate must consist of characters from the class's alphabet. A window of w characters
    with counts c has entropy log2(w) - sum(c log2 c) / w. Each step removes one character from the
    counts, adds another, and updates the sum incrementally for those two terms.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNIT) for count in range(window + 1)
    ]
    deltas = f"array({', '.join(f'{b - a}L' for a, b in zip(terms, terms[1:]))})"
    max_total = math.floor(
        (math.log2(window) - character_class.min_bits) * window * _UNIT
    )

    codes = (
        f"transform(split({candidate}, ''), _c -> instr({literal(alphabet)}, _c) - 1)"
    )
    outgoing_code = f"if(_w.seen < {window}, -1, _codes[_w.seen - {window}])"
    counts = (
        "transform(_w.counts, (_n, _code) -> _n + int(_code = _in) - int(_code = _out))"
    )
    total = (
        f"_w.total - if(_out < 0, 0, {deltas}[_w.counts[_out] - 1])"
        f" + {deltas}[_w.counts[_in] - int(_in = _out)]"
    )
    init_state = f"named_struct('seen', 0, 'total', 0L, 'counts', array_repeat(0, {len(alphabet)}))"
    next_state = (
        f"named_struct('seen', _w.seen + 1, 'total', {total}, 'counts', {counts})"
    )
    meets_threshold = f"_w.seen >= {window} AND _w.total <= {max_total}L"
    step = f"(_w, _in) -> if({meets_threshold}, _w, {let('_out', outgoing_code, next_state)})"
    # Pre-filter: a window's entropy cannot exceed log2 of the run's distinct character count.
    has_enough_distinct = (
        f"size(array_distinct(_codes)) >= {math.floor(2**character_class.min_bits)}"
    )
    window_scan = f"aggregate(_codes, {init_state}, {step}, _w -> {meets_threshold})"
    return let("_codes", codes, f"{has_enough_distinct} AND {window_scan}")


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array (see ``Scanner.spans``) for each row.

    Rows are processed independently, so null and duplicate ids are preserved. Null and empty texts
    have no secrets, and long texts are scanned in full. Empty input returns no rows, and other
    columns are ignored.
    """
    return texts(docs).selectExpr("doc_id", f"{scanner.spans('text')} AS secrets")


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping or adjacent spans into one.

    No rows are dropped. Texts without secrets, including nulls, are unchanged.
    """
    # With starts and ends sorted independently, the gaps to keep run from each end to the next start.
    gap_starts = "concat(array(0L), sort_array(_secrets.end))"
    gap_ends = "array_append(sort_array(_secrets.start), bigint(size(_chars)))"
    gaps = f"zip_with({gap_starts}, {gap_ends}, (_a, _b) -> named_struct('start', _a, 'end', _b))"
    should_keep = "_g.start < _g.end OR _i IN (0, size(_secrets))"
    gap_chars = (
        "transform(sequence(int(_g.start), int(_g.end) - 1), _at -> _chars[_at])"
    )
    gap_text = f"if(_g.start < _g.end, array_join({gap_chars}, ''), '')"
    gap_texts = (
        f"transform(filter({gaps}, (_g, _i) -> {should_keep}), _g -> {gap_text})"
    )
    joined = f"array_join({gap_texts}, {literal(placeholder)})"
    redacted = f"if(size(_secrets) = 0, text, {let('_chars', f"split({VALID_TEXT}, '')", joined)})"
    return with_text(docs, let("_secrets", scanner.spans(VALID_TEXT), redacted))
