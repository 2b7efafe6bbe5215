"""Detect credentials using regex rules and tokenizer compression ratio.

A BPE vocabulary trained on natural language and code encodes such text at three or more characters
per token. Random strings average well under two, regardless of their alphabet or prefix.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rxmirror.llm.documents import valid_utf8_text
from rxmirror.llm.vocabulary import read_byte_ranks
from rxmirror.llm.workers import add_columns_by_row

RANDOM_KIND = "random"
Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects a secret in capture group ``group``.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def matches(self, text: str) -> Iterator[re.Match[str]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match


# Match values assigned to credential keywords, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Allowlist of digests and identifiers, which may compress poorly but are meant to be public.
_BENIGN_FORMAT_PATTERN = re.compile(
    r"""
      (?i: (0x)? ([0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}
                  | [0-9a-f]{96} | [0-9a-f]{128}) )               # MD5 and the SHA family
    | (?i: .* [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12} )       # ends in a UUID
    | sha(1|256|384|512)- .+                                      # subresource integrity
    | Qm [1-9A-HJ-NP-Za-km-z]{44}                                 # content address
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                # ULID
    | [A-Z]{2} [0-9]{2} [A-Z]{0,4} [0-9]{10,}                     # bank account
    | [0-9T+/_-]+ Z?                                              # numbers, dates and times
    | [+/_-]*+ ( ([A-Z]{2,}+ | [a-z]++ | [A-Z][a-z]{2,}+) ([A-Z][a-z]{2,}+)*+ [0-9]{0,4}+
                 ([+/_-]++ | $) | [0-9]++ ([+/_-]++ | $) )++      # words, names in code, paths
    """,
    re.VERBOSE,
)
# Keywords that precede a digest or embedded data.
_BENIGN_LABEL_PATTERN = re.compile(
    r"""(?i)\b(md5|sha-?[0-9]+|checksum|digest|commit|etag|base64)["' :=,]{1,4}$"""
)
_LABEL_LOOKBEHIND = 16

# The pre-tokenization pattern expected by the tiktoken rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-pair encoding is quadratic in word length, so long words are tokenized in segments.
_SEGMENT_LENGTH = 512


class SecretScanner:
    """Scans texts for secrets within a single Spark task."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        rules: Sequence[SecretRule],
        min_length: int,
        threshold: float,
        whole_matches: bool = False,
    ):
        from tiktoken import Encoding

        self._encoding = Encoding(
            "scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._candidate = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}")
        self._rules = rules
        self._threshold = threshold
        self._whole_matches = whole_matches

    def characters_per_token(self, word: str) -> float:
        segments = (
            word[i : i + _SEGMENT_LENGTH] for i in range(0, len(word), _SEGMENT_LENGTH)
        )
        return len(word) / sum(
            len(self._encoding.encode_ordinary(segment)) for segment in segments
        )

    def _random_spans(self, text: str) -> Iterator[Span]:
        for match in self._candidate.finditer(text):
            start, end = match.span()
            benign_label = _BENIGN_LABEL_PATTERN.search(
                text, max(start - _LABEL_LOOKBEHIND, 0), start
            )
            if benign_label or _BENIGN_FORMAT_PATTERN.fullmatch(match[0]):
                continue
            if self.characters_per_token(match[0]) < self._threshold:
                yield RANDOM_KIND, start, end

    def scan(self, text: str) -> tuple[list[Span]]:
        findings, rule_spans = [], set()
        for rule in self._rules:
            for match in rule.matches(text):
                findings.append(
                    (rule.kind, *match.span(0 if self._whole_matches else rule.group))
                )
                rule_spans.add(match.span(rule.group))
        findings += (
            span for span in self._random_spans(text) if span[1:] not in rule_spans
        )
        return (sorted(findings, key=lambda span: span[1]),)


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    rules: Sequence[SecretRule] = BASE_RULES,
    min_length: int = 20,
    max_characters_per_token: float = 1.9,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each suspected secret.

    Rule matches are always reported. In addition, a run of at least ``min_length`` base64 or
    base64url characters is reported as "random" if it is not a known digest or identifier and the
    tiktoken vocabulary at ``ranks_path`` encodes it below ``max_characters_per_token``. Offsets are
    zero-based code point indices with an exclusive end. Spans are sorted by start, then rule order.

    By default a rule's span covers only the secret value, which is the part to redact. With
    ``whole_matches`` it covers the full match, so an assignment's span starts at the variable name.

    Every row is scanned independently and without truncation, regardless of its id or any
    duplicates. Null and empty texts produce an empty list. Existing columns are preserved unless
    they are named ``secrets``.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_byte_ranks(ranks_path)
    )
    scanner_args = rules, min_length, max_characters_per_token, whole_matches
    return add_columns_by_row(
        docs,
        "secrets array<struct<kind: string, start: int, end: int>>",
        lambda: SecretScanner(ranks_broadcast.value, *scanner_args).scan,
        valid_utf8_text(),
    )


def redact_secrets(
    text: Column | str, secrets: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace each secret in ``text``, or each group of overlapping secrets, with one ``mask``.

    Null text is treated as empty. The result is null if ``secrets`` is null, so that unscanned text
    can't be mistaken for clean text.
    """

    def redact_text(raw_text: str, spans: list[dict] | None) -> str | None:
        if spans is None:
            return None
        parts, end = [], 0
        for span in spans:
            if span["start"] >= end:
                parts += raw_text[end : span["start"]], mask
            end = max(end, span["end"])
        return "".join([*parts, raw_text[end:]])

    # Use a UDF: Spark's substring scans from the start, which is quadratic with many secrets.
    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return redact_batch(valid_utf8_text(text), secrets)
