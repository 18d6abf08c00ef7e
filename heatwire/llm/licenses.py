"""Find licence notices and SPDX identifier tags with one Aho-Corasick pass over the words of each text."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatwire.functions.arrow import Batches, ddl_to_arrow_struct
from heatwire.llm.blocks import (
    RaggedArray,
    make_byte_lookup,
    run_start_mask,
    iter_text_blocks,
)
from heatwire.llm.corpus import to_keyed_bytes
from heatwire.llm.license_expressions import (
    ExpressionError,
    LicenseEvaluation,
    combine,
    evaluate,
    classify_license,
)

# Lowercase notice phrases mapped to their licence families.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FURTHER_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
_TAG_PHRASE = "spdx license identifier"
# Wording just before a phrase that marks it as a licence grant rather than a mention.
_GRANT_PATTERN = re.compile(
    r" (?:under|subject to|governed by)(?: (?:the|an?|terms|of))* $"
)
_GRANT_LOOKBACK = 40
# Confidence that a licence applies to the text, by match type.
_TAG_SCORE = 1.0
_GRANT_SCORE = 0.9
_MENTION_SCORE = 0.5
_BROKEN_TAG_SCORE = 0.25

_TAG_VALUE_PATTERN = re.compile(
    rb"identifier[ \t]*:((?:(?!spdx.license)[a-z0-9.:+() \t-])*+)"
)
_IS_WORD_BYTE = make_byte_lookup(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_REPORT_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, expression string, terms string"
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licences referenced in each document. No shuffle is needed.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row has:

    - ``n_words``: the word count.
    - ``n_base``: the number of ``BASE_PHRASES`` matches.
    - ``first_word``, ``last_word``: the starting word index of the first and last base match, or null.
    - ``base_labels``: the licence families of the base matches.
    - ``labels``: those families plus any from ``FURTHER_PHRASES`` and tags. A malformed tag adds ``invalid-tag``.
    - ``score``: the confidence, from 0 to 1, of the strongest match (tag, grant or mention).
    - ``expression``: the valid tags, or the notices if there are none, joined with AND.
    - ``terms``: the licence category that ``expression`` evaluates to.

    Null or empty text produces zero words, empty labels and a null expression. Long texts are scanned
    in full. Rows are processed independently, regardless of ids or duplicates. Extra columns are
    ignored, and an empty input produces no rows.
    """
    schema = pa.schema(ddl_to_arrow_struct(_REPORT_SCHEMA))

    def scan_partition(batches: Batches) -> Batches:
        automaton = ahocorasick.Automaton()
        for phrase in (*BASE_PHRASES, *FURTHER_PHRASES, _TAG_PHRASE):
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for block, texts in iter_text_blocks(batches):
            doc_matches = zip(
                block["doc_id"].to_pylist(), _scan_block(texts, automaton)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"doc_id": doc_id, **matches.report()}
                    for doc_id, matches in doc_matches
                ],
                schema,
            )

    return (
        to_keyed_bytes(documents)
        .select("doc_id", "data")
        .mapInArrow(scan_partition, _REPORT_SCHEMA)
    )


@dataclass
class _LicenseMatches:
    """Licence matches for one document. Phrase matches are keyed by the index of their first word."""

    n_words: int
    base: dict[int, str] = field(default_factory=dict)
    notices: dict[int, str] = field(default_factory=dict)
    tags: dict[str, LicenseEvaluation] = field(default_factory=dict)
    broken_tag: bool = False
    score: float = 0.0

    def add_phrase(self, phrase: str, word_index: int, is_grant: bool) -> None:
        if phrase in BASE_PHRASES:
            self.base[word_index] = BASE_PHRASES[phrase]
        # A longer phrase starting at the same word is matched later, so it overwrites the shorter one.
        self.notices[word_index] = BASE_PHRASES.get(phrase) or FURTHER_PHRASES[phrase]
        self.score = max(self.score, _GRANT_SCORE if is_grant else _MENTION_SCORE)

    def add_tag(self, expression: str) -> None:
        try:
            tag = evaluate(expression.rstrip(" \t.-"))
        except ExpressionError:
            self.broken_tag, self.score = True, max(self.score, _BROKEN_TAG_SCORE)
        else:
            self.tags[tag.text], self.score = tag, _TAG_SCORE

    def report(self) -> dict:
        notice_labels = set(self.notices.values())
        labels = notice_labels.union(
            self.base.values(), *(tag.labels for tag in self.tags.values())
        )
        # Open licences often follow an "all rights reserved" copyright line and take precedence over it.
        effective_labels = notice_labels - {"all-rights-reserved"} or notice_labels
        operands = list(self.tags.values()) or [
            classify_license(label) for label in sorted(effective_labels)
        ]
        combined = reduce(partial(combine, "and"), operands) if operands else None
        return {
            "n_words": self.n_words,
            "n_base": len(self.base),
            "first_word": min(self.base, default=None),
            "last_word": max(self.base, default=None),
            "base_labels": ",".join(sorted(set(self.base.values()))),
            "labels": ",".join(
                sorted(labels | {"invalid-tag"} if self.broken_tag else labels)
            ),
            "score": self.score,
            "expression": combined and combined.text,
            "terms": combined and combined.terms.name.lower(),
        }


def _scan_block(
    texts: RaggedArray, automaton: ahocorasick.Automaton
) -> list[_LicenseMatches]:
    lowercase_bytes = texts.values.tobytes().lower()
    data = np.frombuffer(lowercase_bytes, np.uint8)
    word_mask = _IS_WORD_BYTE[data]
    word_offsets = np.flatnonzero(run_start_mask(texts, word_mask))
    first_word_indices = np.searchsorted(word_offsets, texts.offsets).tolist()
    masked_texts = RaggedArray(np.where(word_mask, data, np.uint8(0x20)), texts.offsets)
    results = []
    for row, text_end in enumerate(texts.offsets[1:].tolist()):
        words = masked_texts[row].tobytes().split()
        normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
        matches = _LicenseMatches(len(words))
        prev_match_end = 0
        space_count = 0
        for match_end, phrase in automaton.iter(normalized_text):
            prev_match_end, space_count = (
                match_end,
                space_count + normalized_text.count(" ", prev_match_end, match_end),
            )
            if phrase != _TAG_PHRASE:
                match_start = match_end - len(phrase)
                is_grant = (
                    _GRANT_PATTERN.search(
                        normalized_text,
                        max(match_start - _GRANT_LOOKBACK, 0),
                        match_start,
                    )
                    is not None
                )
                matches.add_phrase(
                    phrase, space_count - 1 - phrase.count(" "), is_grant
                )
            elif tag_match := _TAG_VALUE_PATTERN.match(
                lowercase_bytes,
                word_offsets[first_word_indices[row] + space_count - 1],
                text_end,
            ):
                matches.add_tag(tag_match[1].decode())
        results.append(matches)
    return results
