"""Detect license notices using dictionary compression followed by fuzzy matching.

A block that contains a template's wording compresses better with that template as the dictionary, even if it is
line-wrapped, commented out or slightly reworded. Compression cannot distinguish version 2 from version 3, so the
templates with the highest savings are then aligned with the block and verified by their word-level differences.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    lit,
    sort_array,
    try_element_at,
)

from feedmend.llm.corpus import map_chunks, select_texts
from feedmend.llm.license_templates import (
    CUES,
    DECISIVE_WORDS,
    SPDX_TAG,
    TEMPLATES,
    TERMS,
    UNKNOWN,
    LicenseTemplate,
)

# Minimum compression saving for a template to be aligned, as a fraction of its saving on its own wording.
MIN_SAVING = 0.15

# A notice may differ from its template by one edit per this many template words.
WORDS_PER_DIFFERENCE = 7

_NOTICES_SCHEMA = (
    "doc_id long, notices array<struct<"
    "start: long, end: long, license: string, terms: string, saving: double, differences: array<string>>>"
)
_CUE = re.compile("|".join(cue.replace(" ", r"\s+") for cue in CUES), re.IGNORECASE)
_WORD = re.compile(r"[vV]?\d+(?:\.\d+)*|(?:(?![vV]\d)[^\W\d_])+")

# A clause ends at punctuation, at a blank line, before a line that starts with a capital, and at some conjunctions.
_CLAUSE_END = re.compile(
    r"[.!?;:,)]\s|\s[-–—|]\s|\n[^\w\n]*\n|\n\W*(?=[A-Z])|(?i:\b(?:and|but|except|unless|only|other than)\b)"
)
_NEGATION = re.compile(
    r"\b(?:not|cannot|never|neither|nor|no\W+longer|nothing|none)\b|n['’]t\b",
    re.IGNORECASE,
)
_GOVERNING_WORD = re.compile(r"\b(?:under|subject)\b", re.IGNORECASE)
_MAX_CLAUSE_CHARS = 200

_IDENTIFIER = r"[A-Za-z0-9](?:[\w.:-]*\w)?\+?"
_OPERAND = rf"[( \t]*{_IDENTIFIER}(?:[ \t]*\))*"
_OPERATOR = r"[ \t]*+\b(?:AND|OR|WITH|and|or|with)\b(?:[ \t\r]*+\n[^\w(\n]*+)?"
_SPDX_EXPRESSION = re.compile(rf":[ \t'\"]*+{_OPERAND}(?:{_OPERATOR}{_OPERAND})*")
_VERSION_SUFFIX = re.compile(r"(?:-only|-or-later|\+)\Z")

# Use short matches and optimal parsing: noise from greedy parsing would exceed a short template's saving.
_COMPRESSION_PARAMS = {
    "window_log": 14,
    "hash_log": 12,
    "chain_log": 12,
    "search_log": 4,
    "min_match": 4,
}


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    terms: str
    saving: float
    differences: list[str]


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``notices``, sorted distinct ``licenses`` and the most restrictive ``terms`` for each row.

    A notice records its span in code points, the template's relative saving, and any missing (``-word``) or extra
    (``+word``) words. Matching ignores case, punctuation and line breaks. Overlapping matches are resolved by most
    matched words, then highest saving, then the span and license name that sort last. Notices negated within their own
    clause are excluded.

    Each identifier in an SPDX expression becomes a notice with its original spelling and the terms of the whole
    expression: the most restrictive for AND, the least for OR. An identifier without a template has ``unknown`` terms.

    Each row is scanned independently and in full, without a shuffle. Texts with no notice, including null and empty
    ones, get empty lists and null terms. Null ids are preserved, and duplicate rows produce duplicate results.
    """
    for template in templates:
        if not _CUE.search(template.wording) or template.terms not in TERMS:
            raise ValueError(
                f"The template for {template.license} needs one of the cues and one of the known terms."
            )
    notices_df = map_chunks(
        select_texts(documents),
        partial(_scan_chunk, templates=tuple(templates)),
        _NOTICES_SCHEMA,
    )
    matched_terms = F.filter(
        lit(list(TERMS)), lambda terms: array_contains("notices.terms", terms)
    )
    licenses = sort_array(array_distinct("notices.license"))
    return notices_df.withColumns(
        {"licenses": licenses, "terms": try_element_at(matched_terms, lit(-1))}
    )


def _scan_chunk(chunk: pa.RecordBatch, templates: tuple[LicenseTemplate, ...]) -> dict:
    scanner = _get_scanner(templates)
    texts = chunk["text"]
    cue_mask = pc.match_substring_regex(
        texts, _CUE.pattern, ignore_case=True
    ).to_pylist()
    notices = [
        scanner.notices(texts[row].as_py()) if has_cue else []
        for row, has_cue in enumerate(cue_mask)
    ]
    return {"doc_id": chunk["doc_id"], "notices": notices}


class LicenseScanner:
    """Scans text for license notices.

    Templates are grouped by length and each group uses its own block size, because a short template's saving would be
    lost in the noise of a long block.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        def get_bucket(template: LicenseTemplate) -> int:
            return len(template.wording).bit_length()

        self._terms = {
            template.license.lower(): template.terms for template in templates
        }
        self._scales = [
            TemplateSet(list(group))
            for _, group in groupby(sorted(templates, key=get_bucket), get_bucket)
        ]

    def notices(self, text: str) -> list[Notice]:
        """Return the verified, non-overlapping notices in a text, sorted by position."""
        selected, covered = [], np.zeros(len(text), bool)
        for _, notice in sorted(self._candidates(text), reverse=True):
            if not covered[notice.start : notice.end].any():
                parsed = (
                    _parse_spdx_expression(notice, text, self._terms)
                    if notice.license == SPDX_TAG.license
                    else [notice]
                )
                covered[notice.start : max(item.end for item in [notice, *parsed])] = (
                    True
                )
                selected += [] if _is_negated(text, notice.start) else parsed
        return sorted(selected)

    def _candidates(self, text: str) -> Iterator[tuple[tuple, Notice]]:
        return (
            candidate
            for template_set in self._scales
            for candidate in template_set.search(text)
        )


class TemplateSet:
    """Templates of similar length, each with a compressor that uses its wording as a raw dictionary."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._templates = templates
        self._wordings = [
            list(map(_normalize_spelling, _WORD.findall(template.wording)))
            for template in templates
        ]
        dictionaries = [
            " ".join(["", *wording, ""]).encode() for wording in self._wordings
        ]
        self._plain = _build_compressor(None)
        self._primed = list(map(_build_compressor, dictionaries))
        self._best_savings = np.array(
            [self._savings(content)[i] for i, content in enumerate(dictionaries)]
        ).clip(1)
        self._reach = 2 * max(len(template.wording) for template in templates)

    def search(self, text: str) -> Iterator[tuple[tuple, Notice]]:
        """Yield ``(priority, notice)`` for each verified match. Results may overlap or contain duplicates."""
        for start, end in self._blocks(text):
            yield from self._confirmed(text, start, end)

    def rank(self, words: list[str]) -> list[tuple[int, float]]:
        """Return ``(template index, relative saving)`` for templates that reach ``MIN_SAVING``, highest first."""
        savings = (
            self._savings(" ".join(["", *words, ""]).encode()) / self._best_savings
        )
        return [
            (index, float(savings[index]))
            for index in np.argsort(-savings)
            if savings[index] >= MIN_SAVING
        ]

    def _savings(self, block: bytes) -> np.ndarray:
        return len(self._plain.compress(block)) - np.array(
            [len(primed.compress(block)) for primed in self._primed]
        )

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of bounded length such that each cue's context window is fully contained in one of them."""
        start = end = None
        for cue in _CUE.finditer(text):
            if start is not None and cue.start() > start + self._reach:
                yield max(start - self._reach, 0), end + self._reach
                start = None
            start = cue.start() if start is None else start
            end = cue.end()
        if start is not None:
            yield max(start - self._reach, 0), end + self._reach

    def _confirmed(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[tuple, Notice]]:
        # Drop words at block boundaries, since they may be truncated.
        word_matches = list(_WORD.finditer(text, start, end))[
            start > 0 : -1 if end < len(text) else None
        ]
        words = [_normalize_spelling(word[0]) for word in word_matches]
        word_set = set(words)
        for index, saving in self.rank(words):
            template, wording = self._templates[index], self._wordings[index]
            if not _is_within_tolerance(
                [f"-{word}" for word in wording if word not in word_set], wording
            ):
                continue
            for match_start, match_end, differences in _find_fuzzy_matches(
                wording, words
            ):
                if _is_within_tolerance(differences, wording):
                    span = (
                        word_matches[match_start].start(),
                        word_matches[match_end - 1].end(),
                    )
                    priority = (
                        template == SPDX_TAG,
                        len(wording) - len(differences),
                        saving,
                    )
                    yield priority, Notice(
                        *span, template.license, template.terms, saving, differences
                    )


_get_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT, **_COMPRESSION_PARAMS
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _normalize_spelling(word: str) -> str:
    """Lowercase a word, normalizing "licence" to "license" and versions such as v3 and 3.0 to 3."""
    word = word.lower()
    return (
        word.removeprefix("v").removesuffix(".0")
        if word[-1].isdigit()
        else word.replace("licenc", "licens")
    )


def _is_negated(text: str, start: int) -> bool:
    """Check for a negation in the notice's clause, either directly before it or linked by "under" or "subject to"."""
    clause = _CLAUSE_END.split(
        text[max(start - _MAX_CLAUSE_CHARS, 0) : _WORD.match(text, start).end()]
    )[-1]
    *before, after = _NEGATION.split(clause)
    return bool(before) and (
        bool(_GOVERNING_WORD.search(after)) or len(_WORD.findall(after)) == 1
    )


def _parse_spdx_expression(
    tag: Notice, text: str, known_terms: Mapping[str, str]
) -> list[Notice]:
    """Parse the licenses that follow an SPDX tag. WITH exceptions are skipped, since they only add permissions."""
    if not (expression := _SPDX_EXPRESSION.match(text, tag.end)):
        return []
    # The stack has one entry per nesting level, holding the rank in ``TERMS`` of each OR alternative so far.
    license_tokens, stack, previous = [], [[0]], ""
    for token in re.compile(rf"[()]|{_IDENTIFIER}").finditer(text, *expression.span()):
        word, rank = token[0].lower(), 0
        if word == "(":
            stack.append([0])
        elif word == ")":
            rank = min(stack.pop()) if len(stack) > 1 else 0
        elif word == "or":
            stack[-1].append(0)
        elif word != "and" and "with" not in (word, previous):
            license_tokens.append(token)
            rank = TERMS.index(known_terms.get(_VERSION_SUFFIX.sub("", word), UNKNOWN))
        stack[-1][-1], previous = max(stack[-1][-1], rank), word
    terms = TERMS[max(map(min, stack))]
    return [
        Notice(*token.span(), token[0], terms, tag.saving, [])
        for token in license_tokens
    ]


def _is_within_tolerance(differences: list[str], wording: list[str]) -> bool:
    changed_words = [
        word[1:] for difference in differences for word in difference.split()
    ]
    changes_license = any(
        word in DECISIVE_WORDS or word[0].isdigit() for word in changed_words
    )
    return (
        not changes_license and len(differences) <= len(wording) // WORDS_PER_DIFFERENCE
    )


def _find_fuzzy_matches(
    wording: list[str], words: list[str]
) -> Iterator[tuple[int, int, list[str]]]:
    """Yield ``(start, end, differences)`` for each span of ``words`` within the edit distance limit of ``wording``."""
    mismatch = np.array(wording)[:, None] != np.array(words)
    insertion_costs = np.arange(len(words) + 1)
    costs = np.zeros((len(wording) + 1, len(words) + 1), int)
    for row in range(1, len(wording) + 1):
        row_costs = np.append(
            row,
            np.minimum(costs[row - 1, :-1] + mismatch[row - 1], costs[row - 1, 1:] + 1),
        )
        costs[row] = (
            np.minimum.accumulate(row_costs - insertion_costs) + insertion_costs
        )
    for end in np.flatnonzero(
        costs[-1] <= len(wording) // WORDS_PER_DIFFERENCE
    ).tolist():
        row, column, differences = len(wording), end, []
        while row:
            if (
                column
                and costs[row, column]
                == costs[row - 1, column - 1] + mismatch[row - 1, column - 1]
            ):
                row, column = row - 1, column - 1
                differences += [f"-{wording[row]} +{words[column]}"] * int(
                    mismatch[row, column]
                )
            elif costs[row, column] == costs[row - 1, column] + 1:
                row -= 1
                differences.append(f"-{wording[row]}")
            else:
                column -= 1
                differences.append(f"+{words[column]}")
        yield column, end, differences[::-1]
