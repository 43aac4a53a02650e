"""Train the tagger, then detect and redact PII in documents."""

import bisect
import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import bounded_sample, null_as_empty
from citeloom.llm.pii.decoding import tag_texts
from citeloom.llm.pii.examples import FINDINGS_TYPE
from citeloom.llm.pii.network import Tagger, fit
from citeloom.llm.pii.patterns import (
    Finding,
    sort_findings,
    is_false_positive,
    match_patterns,
)
from citeloom.llm.tasks import computed_columns

# Shorter spans cannot identify a person.
_MIN_FINDING_LENGTH = 7


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    n_steps: int = 1_200,
    seed: int = 0,
) -> Tagger:
    """Fit the tagger on at most ``max_examples`` ``(text, spans)`` rows, sampled by hash.

    Spans are ``(kind, start, end)`` with code point offsets. Null text or spans count as empty.
    """
    sample = bounded_sample(
        labelled_df.select(null_as_empty().alias("text"), "spans"), max_examples
    )
    return fit([(text, spans or ()) for text, spans in sample.collect()], n_steps, seed)


def _filter_new_findings(
    text: str, pattern_findings: list[Finding], tagger_findings: list[Finding]
) -> Iterator[Finding]:
    """Yield trimmed tagger findings that pass validation and overlap no pattern match."""
    starts = [finding.start for finding in pattern_findings]
    running_max_end = list(
        itertools.accumulate(
            (finding.end for finding in pattern_findings), max, initial=0
        )
    )
    for kind, raw_start, raw_end in tagger_findings:
        value = text[raw_start:raw_end].strip()
        start = text.index(value, raw_start)
        is_new = (
            running_max_end[bisect.bisect_left(starts, start + len(value))] <= start
        )
        if (
            is_new
            and len(value) >= _MIN_FINDING_LENGTH
            and not is_false_positive(kind, value)
        ):
            yield Finding(kind, start, start + len(value))


def _detect_spans(texts: list[str], tagger: Tagger, caution: float) -> Iterator[tuple]:
    for text, tagger_findings in zip(texts, tag_texts(tagger, texts, caution)):
        pattern_findings = match_patterns(text)
        yield pattern_findings, sort_findings(
            [
                *pattern_findings,
                *_filter_new_findings(text, pattern_findings, tagger_findings),
            ]
        )


def find_personal_data(
    documents: DataFrame, tagger: Tagger, caution: float = 1.0
) -> DataFrame:
    """Add ``pattern_spans`` (pattern matches) and ``spans`` (pattern and tagger findings).

    Both are arrays of ``(kind, start, end)`` with code point offsets, sorted by start and empty
    for null text. The tagger scans the full text. It adds a span only if the span raises the log
    odds of the tags by more than ``caution`` and overlaps no pattern match. Numbers that fail
    validation are excluded.
    """
    detect = partial(_detect_spans, tagger=tagger, caution=caution)
    schema = f"pattern_spans {FINDINGS_TYPE}, spans {FINDINGS_TYPE}"
    return documents.withColumns(computed_columns(detect, schema, null_as_empty()))


def _redact_text(text: str | None, spans: list[dict]) -> tuple[str | None]:
    if not spans:
        return (text,)
    parts, cursor = [], 0
    for kind, start, end in map(dict.values, spans):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return ("".join([*parts, text[cursor:]]),)


def redact(documents: DataFrame) -> DataFrame:
    """Replace ``spans`` in ``text`` with placeholders like ``[EMAIL]``, merging overlaps."""
    redacted_columns = computed_columns(
        partial(map, _redact_text), "text string", F.col("text"), F.col("spans")
    )
    return documents.withColumns(redacted_columns)
