"""Generate synthetic training data for the tagger when no hand-labelled spans are available.

Corpus passages provide the background text. Random PII values are injected into them, both in
standard formats and in variants that the strict patterns miss. Non-PII numbers and codes are
injected as negative examples.
"""

import itertools
import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import bounded_sample
from citeloom.llm.pii.patterns import Finding, match_patterns

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# In a template, {w} is a word, {b} a number up to 255, and {d4} four characters from alphabet d.
# Angle brackets delimit the labelled span; without them, the whole value is labelled.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "u": string.digits + string.ascii_uppercase,
    "m": string.digits + string.ascii_letters,
}
_PII_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.{d2}@{w}{d1}.{w}.net",
        "{w}_{w}{d2}@{w}.{w}.com",
        "{w} [at] {w} [dot] com",
        "{w}.{w}(at){w}.org",
    ),
    "ip": ("{b}.{b}.{b}.{b}", "{b}[.]{b}[.]{b}[.]{b}", "2001:{h3}:{h4}:{h4}::{h4}"),
    "card": ("{d16}", "{d4} {d4} {d4} {d4}", "{d4}-{d4}-{d4}-{d4}", "{d4} {d6} {d5}"),
    "phone": (
        "+{d1} ({d3}) {d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d11}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
    ),
    "secret": (
        "AKIA{u16}",
        "password=<{h18}>",
        "password: <{m14}>",
        'token = "<{h40}>"',
        "api_key=<{m32}>",
        "Bearer <{m28}>",
    ),
}
_NON_PII_TEMPLATES = (
    "{d1}",
    "{d2}",
    "{d3}",
    "{d5}",
    "19{d2}",
    "(20{d2})",
    "19{d2}-20{d2}",
    "20{d2}-0{d1}-1{d1}",
    "{d2}/{d2}/20{d2}",
    "{d2}:{d2}",
    "{d1}.{d1}",
    "Version {d1}.{d1}.",
    "v{d1}.{d2}.{d1}",
    "${d1},{d3}.{d2}",
    "{d2}%",
    "pp. {d3}-{d3}",
    "{W}-{W} {d1}.{d1}.",
    "{W} {W} {W}",
    "{w}{w}{w}{w}{w}{w}{w}{w}",
    "{w}-{w}-{w}",
    "{w}{d1}",
    "{w}_{w}",
    "{w}={w}",
    '{w} = "{w}"',
    "{w}: {w}",
    "{w}.{w}({w})",
    "[{d2}]",
    "@{w}",
    "www.{w}.com",
    "https://{w}.org/{w}/{d3}",
)
_PLACEHOLDER_PATTERN = re.compile(r"\{([A-Za-z])([0-9]*)\}")
_PASSAGE_LENGTH = 120


class _SyntheticValueInjector:
    """Injects randomly generated values into passages."""

    def __init__(self, passages: Sequence[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._words = re.findall(r"\b[a-z]{3,12}\b", " ".join(passages))

    def _field(self, placeholder: re.Match) -> str:
        name, length = placeholder.groups()
        if name == "b":
            return str(self._random.randrange(256))
        if name in _ALPHABETS:
            return "".join(self._random.choices(_ALPHABETS[name], k=int(length)))
        word = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 9))
        )
        if self._words and self._random.random() < 0.6:
            word = self._random.choice(self._words)
        return word.upper() if name == "W" else word

    def _value(self, templates: Sequence[str]) -> str:
        return _PLACEHOLDER_PATTERN.sub(self._field, self._random.choice(templates))

    def example(self, passage: str) -> tuple[str, list[Finding]]:
        """Build a labelled example by randomly injecting up to one PII and one non-PII value.

        A passage that already has pattern matches is returned unchanged, labelled with them.
        """
        if findings := match_patterns(passage):
            return passage, findings
        words = passage.split(" ")
        if self._random.random() < 0.5:
            words.insert(
                self._random.randint(0, len(words)), self._value(_NON_PII_TEMPLATES)
            )
        if self._random.random() < 0.35:
            return " ".join(words), []
        kind = self._random.choice(list(_PII_TEMPLATES))
        value = self._value(_PII_TEMPLATES[kind])
        prefix, value, suffix = (
            re.split("[<>]", value) if "<" in value else ("", value, "")
        )
        insert_index = self._random.randint(0, len(words))
        before = " ".join([*words[:insert_index], prefix])
        after = " ".join(
            [
                suffix + self._random.choice(["", "", "", ".", ","]),
                *words[insert_index:],
            ]
        )
        return before + value + after, [
            Finding(kind, len(before), len(before) + len(value))
        ]


def bootstrap_examples(
    documents: DataFrame, n_examples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` ``(text, spans)`` rows from at most that many corpus passages."""
    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _PASSAGE_LENGTH, F.lit(1))
    )
    passage = F.substring("text", offset.cast("int") + 1, _PASSAGE_LENGTH).alias(
        "passage"
    )
    sample = bounded_sample(
        documents.filter(F.col("text").isNotNull()).select(passage), n_examples
    )
    passages = [row.passage for row in sample.collect()] or [""]
    injector = _SyntheticValueInjector(passages, seed)
    examples = map(
        injector.example, itertools.islice(itertools.cycle(passages), n_examples)
    )
    return documents.sparkSession.createDataFrame(
        examples, f"text string, spans {FINDINGS_TYPE}"
    )
