"""Matching of analyst-defined regular expressions with Python syntax and semantics.

Nearly all patterns are simple: literals, character classes, anchors, alternations, and quantifiers
on single characters. These are translated to Java and evaluated in the JVM. Java recurses on every
repetition of a group, which would overflow the stack on long text, and it lacks some Python
constructs. All other patterns therefore fall back to Python, whose engine keeps state on the heap.
"""

import re
import warnings
from collections.abc import Iterable
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.text import contains_any
from coldledger.runtime import register_pickle_by_value

# Each JVM pattern adds a branch to the generated code. Any beyond this limit fall back to Python.
MAX_PRECOMPILED_PATTERNS = 50

# Java's stack depth also grows with pattern length.
_MAX_SIMPLE_PATTERN_LENGTH = 200
_SIMPLE_TOKEN_PATTERN = re.compile(
    r"""(?P<character>
            \\[dswDSWnrt] | \\\W | [^\\^$*+?{}\[\]()|]
          | \[ \^? (?: \w-\w | [\w\ .,/\#] | \\[dswnrt] )+ -? \]
        ) (?P<repeat> (?: [*+?] | \{ \d\d? (?: ,\d\d? )? \} ) \?? )?
      | \\[bAZ] | [$^|] | \(\?: | \( | \)\??""",
    re.VERBOSE | re.ASCII,
)
# An alternation of up to four literals. Longer lists would bloat the generated code.
_LITERAL_ALTERNATION_PATTERN = re.compile(r"[\w \-]+(\|[\w \-]+){0,3}")

# Java equivalents of Python's shorthand character classes, assuming the same Unicode version.
_CHARACTER_CLASSES = {
    "d": r"\p{Nd}",
    "s": r"\t-\r\x1c-\x1f\x85\p{Z}",
    "w": r"\p{L}\p{N}_",
}
# Unicode planes from this code point up contain no letters, digits or whitespace.
_CODE_POINT_LIMIT = 0x40000
# Java equivalents of Python's shorthands and anchors. Shorthands in brackets are expanded later.
_JAVA_TRANSLATIONS = {
    **{rf"\{name}": rf"[\{name}]" for name in _CHARACTER_CLASSES},
    **{rf"\{name.upper()}": rf"[^\{name}]" for name in _CHARACTER_CLASSES},
    ".": r"[^\n]",
    "^": r"\A",
    "$": r"(?=\n?\z)",
    r"\Z": r"\z",
    r"\b": r"(?:(?<![\w])(?=[\w])|(?<=[\w])(?![\w]))",
    "(": "(?:",
}
# Consumes no input, but a non-BMP character makes Java advance and look behind by code point.
_FORCE_CODE_POINT_MATCHING = "\U00010000{0}"

_PYTHON_MATCHES_COLUMN = "found_by_python"


class PatternMatcher:
    """Matches text against regex patterns stored in a column. An invalid pattern never matches.

    ``known_patterns`` lists every pattern the column can contain, or is None if there are too many.
    Query plans use Python UDFs only if it is None or a valid pattern is not handled in the JVM.
    """

    def __init__(self, known_patterns: Iterable[str] | None):
        unique_patterns = sorted(set(known_patterns or ()))
        self._are_listed = known_patterns is not None
        self.invalid = [
            pattern for pattern in unique_patterns if compiled(pattern) is None
        ]
        self._plain = list(
            islice(filter(to_java, unique_patterns), MAX_PRECOMPILED_PATTERNS)
        )
        self._need_python = known_patterns is None or len(
            self.invalid + self._plain
        ) < len(unique_patterns)

    def is_valid(self, pattern: Column) -> Column:
        if self._are_listed:
            return ~pattern.isin(self.invalid)
        register_pickle_by_value()
        return F.arrow_udf(_validate_patterns, "boolean")(pattern)

    def left_to_python(self, patterns: Column) -> Column:
        """Filter an array of patterns to those that need the Python fallback in :meth:`prepare`."""
        return F.array_except(patterns, F.lit(["", *self._plain, *self.invalid]))

    def prepare(self, rows: DataFrame, text: Column, patterns: Column) -> DataFrame:
        """Evaluate each row's :meth:`left_to_python` patterns and add the result for :meth:`match`.

        Text is sent to Python only for rows that have such patterns.
        """
        if not self._need_python:
            return rows
        register_pickle_by_value()
        search_udf = F.arrow_udf(_find_matching_patterns, "array<string>")
        matched_patterns = search_udf(
            F.when(F.array_size(patterns) > 0, text), patterns
        )
        # A generator stops the UDF being inlined into later filters; other filters still push down.
        return rows.withColumn(
            _PYTHON_MATCHES_COLUMN, F.explode(F.array(matched_patterns))
        )

    def match(self, text: Column, pattern: Column) -> Column:
        """Check whether the pattern matches anywhere in the text, on rows from :meth:`prepare`."""
        case_expr = F.when(F.lit(False), False)
        for simple_pattern in self._plain:
            case_expr = case_expr.when(
                pattern == simple_pattern, _match_simple_pattern(text, simple_pattern)
            )
        return case_expr.otherwise(
            F.array_contains(_PYTHON_MATCHES_COLUMN, pattern)
            if self._need_python
            else False
        )


def compiled(pattern: str) -> re.Pattern | None:
    """Compile a Python regex, returning None if it is invalid."""
    try:
        with warnings.catch_warnings(action="ignore"):
            return re.compile(pattern)
    except (re.error, OverflowError, RecursionError, ValueError):
        return None


def to_java(pattern: str) -> str | None:
    """Translate a valid, simple pattern to an equivalent Java regex; otherwise return None."""
    if (
        len(pattern) > _MAX_SIMPLE_PATTERN_LENGTH
        or _SIMPLE_TOKEN_PATTERN.sub("", pattern)
        or not compiled(pattern)
    ):
        return None
    return (
        _SIMPLE_TOKEN_PATTERN.sub(_token_to_java_regex, pattern)
        + _FORCE_CODE_POINT_MATCHING
    )


def _token_to_java_regex(part: re.Match) -> str:
    token = part["character"] or part[0]
    token = _JAVA_TRANSLATIONS.get(token) or token.replace("-]", r"\-]")
    return re.sub(r"\\([dsw])", lambda shorthand: _members(shorthand[1]), token) + (
        part["repeat"] or ""
    )


@cache
def _members(category: str) -> str:
    """Build a Java character class body that exactly matches a Python shorthand class.

    The JVM is queried once per category to correct for Unicode version differences. The
    corrections are never evaluated for ASCII text.
    """
    class_body = _CHARACTER_CLASSES[category]
    java_pattern = getattr(SparkSession.active()._jvm, "java.util.regex.Pattern")
    characters = (
        np.arange(_CODE_POINT_LIMIT, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    included_chars, excluded_chars = (
        re.sub(rf"\{name}+", "", characters) for name in category.upper() + category
    )
    missing_chars = (
        java_pattern.compile(f"[{class_body}]+").matcher(included_chars).replaceAll("")
    )
    extra_chars = (
        java_pattern.compile(f"[^{class_body}]+").matcher(excluded_chars).replaceAll("")
    )
    if missing_chars:
        class_body += rf"[[^\x00-\x7f]&&[{_to_character_ranges(missing_chars)}]]"
    return (
        f"[[{class_body}]&&[^{_to_character_ranges(extra_chars)}]]"
        if extra_chars
        else class_body
    )


def _to_character_ranges(sorted_chars: str) -> str:
    code_points = np.fromiter(map(ord, sorted_chars), int)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(chr(run[0]) + f"-{chr(run[-1])}" * (len(run) > 1) for run in runs)


def _match_simple_pattern(text: Column, pattern: str) -> Column:
    """Match a simple pattern in the JVM.

    Most patterns are alternations of literals, for which substring search is several times faster.
    """
    if _LITERAL_ALTERNATION_PATTERN.fullmatch(pattern):
        return contains_any(text, pattern.split("|"))
    matches_regex = text.rlike(to_java(pattern))
    stripped_pattern = pattern.replace(r"\b", "")
    if _LITERAL_ALTERNATION_PATTERN.fullmatch(stripped_pattern):
        return contains_any(text, stripped_pattern.split("|")) & matches_regex
    return matches_regex


def _validate_patterns(patterns: pa.Array) -> pa.Array:
    return pa.array(
        [compiled(pattern or "") is not None for pattern in patterns.to_pylist()],
        pa.bool_(),
    )


def _find_matching_patterns(texts: pa.Array, patterns: pa.Array) -> pa.Array:
    """Return each text's matching patterns, evaluating each distinct text-pattern pair once."""
    flat_patterns = patterns.flatten()
    texts = texts.dictionary_encode()
    unique_texts = texts.dictionary.to_numpy(zero_copy_only=False)
    encoded_patterns = flat_patterns.dictionary_encode()
    row_indices = pc.list_parent_indices(patterns).to_numpy()
    text_ids = texts.indices.fill_null(-1).to_numpy()[row_indices]
    pattern_ids = encoded_patterns.indices.to_numpy()

    match_mask = np.zeros(len(flat_patterns), bool)
    pairs_by_pattern = np.split(
        np.argsort(pattern_ids), np.cumsum(np.bincount(pattern_ids))
    )
    for pattern, pair_indices in zip(
        map(compiled, encoded_patterns.dictionary.to_pylist()), pairs_by_pattern
    ):
        if pattern:
            pair_indices = pair_indices[text_ids[pair_indices] >= 0]
            unique_text_ids, inverse = np.unique(
                text_ids[pair_indices], return_inverse=True
            )
            match_mask[pair_indices] = np.fromiter(
                map(pattern.search, unique_texts[unique_text_ids]), bool
            )[inverse]
    offsets = np.searchsorted(row_indices[match_mask], np.arange(len(patterns) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), flat_patterns.filter(match_mask)
    )
