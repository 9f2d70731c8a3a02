"""Detect and mask secrets in documents.

Three regexes produce the base findings: values assigned to a name such as `password`, AWS access key ids, and long
hex strings. All other findings require structural validation: base64 and hex candidates are decoded, and must either
parse as a private key, a signed token or credentials, or contain a secret themselves. This avoids false positives on
checksums, images and certificates while still detecting keys without ASCII armour.

Documents are processed in a single scan without a shuffle. One regex prefilters each batch, so only the few texts
that contain a candidate are inspected individually.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.key_formats import (
    detect_armoured_key_format,
    from_base64,
    decode_base64_lines,
    detect_private_key_format,
    detect_signing_algorithm,
)
from feedloom.llm.tasks import map_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

_SECRET_NAME_PATTERN = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT = re.compile(
    _SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_VALUE_LENGTH = 6

_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
_FULL_LINE = r"[A-Za-z0-9+/]{60,}+={0,2}"
_BREAK = r"\r?\n[ \t]*+"
_WRAPPED_BASE64 = re.compile(
    rf"({_FULL_LINE}(?:{_BREAK}{_FULL_LINE})*+)(?:{_BREAK}[A-Za-z0-9+/=]++)?"
)
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,})\.([\w-]+)\.([\w-]{24,})", re.ASCII)
_BASIC_AUTH = re.compile(r"Basic +([A-Za-z0-9+/]{8,}={0,2})")
_CREDENTIALS = re.compile(rb"[\w.@+-]{2,}:[!-~]{3,}")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{24,}")
_MAX_DECODE_DEPTH = 3

_PREFILTER_PATTERN = "|".join(
    [
        _SECRET_NAME_PATTERN + r"""["']? *[:=]""",
        "AKIA",
        "-----BEGIN ",
        "Basic ",
        "[A-Za-z0-9+/_-]{24}",
    ]
)
_FINDINGS_SCHEMA = (
    "findings array<struct<"
    "kind: string, start: bigint, end: bigint, format: string, sha256: string, match_start: bigint>>"
)


class Finding(NamedTuple):
    """A secret's span in code points, end exclusive. `format` is the validated format, or None for base findings."""

    kind: str
    start: int
    end: int
    format: str | None = None


def find_secrets(text: str, max_depth: int = _MAX_DECODE_DEPTH) -> list[Finding]:
    """Return all findings, sorted by start and then by `KINDS` order. Findings of different kinds may overlap."""
    findings = {
        *_base_findings(text),
        *(_confirmed_findings(text, max_depth) if max_depth else ()),
    }
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `findings` for each row. Findings contain the secret's SHA-256 instead of its value.

    `start` and `end` delimit the secret. `match_start` is the start of the full match, which includes the key name
    for assignments. Null and empty texts have no findings. Rows with null or duplicate ids are scanned normally.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        findings: list[list[tuple]] = [[]] * len(texts)
        for row, text in _iter_candidate_texts(texts):
            findings[row] = list(_iter_finding_rows(text))
        return [findings]

    return map_texts(docs, scan_batch, _FINDINGS_SCHEMA)


def summarize_exposure(findings_df: DataFrame) -> DataFrame:
    """Return the occurrence count and lowest `doc_id` of each distinct secret, to help prioritize revocation."""
    by_secret = findings_df.select("doc_id", F.inline("findings")).groupBy(
        "kind", "format", "sha256"
    )
    return by_secret.agg(
        F.count("*").alias("occurrences"), F.min("doc_id").alias("first_doc_id")
    )


def mask_secrets(
    docs: DataFrame, mask: str = "<SECRET>", kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Replace findings of the given `kinds` with `mask`, merging overlapping spans. Null texts stay null."""

    def mask_batch(texts: pa.Array) -> list[list]:
        masked: list[str | None] = [None] * len(texts)
        for row, text in _iter_candidate_texts(texts):
            parts, cursor = [], 0
            for finding in (
                finding for finding in find_secrets(text) if finding.kind in kinds
            ):
                if finding.start >= cursor:
                    parts += [text[cursor : finding.start], mask]
                cursor = max(cursor, finding.end)
            masked[row] = "".join(parts) + text[cursor:]
        return [masked]

    masked_df = map_texts(
        docs, mask_batch, "masked string", [F.struct("*").alias("row")]
    )
    return masked_df.select(
        F.col("row").withField("text", F.coalesce("masked", "row.text")).alias("row")
    ).select("row.*")


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def _iter_finding_rows(text: str) -> Iterator[tuple]:
    match_starts = {
        Finding("assign", *match.span(1)): match.start()
        for match in _ASSIGNMENT.finditer(text)
    }
    for finding in find_secrets(text):
        yield *finding, _sha256(text[finding.start : finding.end]), match_starts.get(
            finding, finding.start
        )


def _sha256(secret: str) -> str:
    return hashlib.sha256(secret.encode()).hexdigest()


def _base_findings(text: str) -> Iterator[Finding]:
    value_spans = (match.span(1) for match in _ASSIGNMENT.finditer(text))
    yield from (
        Finding("assign", start, end)
        for start, end in value_spans
        if end - start >= _MIN_VALUE_LENGTH
    )
    yield from (
        Finding("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text)
    )
    yield from (Finding("hex", *match.span()) for match in _HEX.finditer(text))


def _confirmed_findings(text: str, max_depth: int) -> Iterator[Finding]:
    is_in_key = bytearray(len(text))
    for key in _find_multiline_keys(text):
        if not is_in_key[key.start]:
            is_in_key[key.start : key.end] = b"\1" * (key.end - key.start)
            yield key
    for match in _JWT.finditer(text):
        if algorithm := detect_signing_algorithm(*match.groups()):
            yield Finding("signed_token", *match.span(), algorithm)
    for match in _BASIC_AUTH.finditer(text):
        if _CREDENTIALS.fullmatch(from_base64(match[1])):
            yield Finding("basic_auth", *match.span(1), "login")
    for encoding, pattern, decode in (
        ("base64", _BASE64_RUN, from_base64),
        ("hex", _HEX_RUN, _decode_hex),
    ):
        for match in (
            match for match in pattern.finditer(text) if not is_in_key[match.start()]
        ):
            blob = decode(match[0])
            if key_format := detect_private_key_format(blob):
                yield Finding("private_key", *match.span(), key_format)
            elif _contains_secret(blob, max_depth - 1):
                yield Finding("encoded", *match.span(), encoding)


def _find_multiline_keys(text: str) -> Iterator[Finding]:
    """Yield ASCII-armoured keys, then keys in bare base64 blocks.

    A short line after a block may be the end of the key or unrelated text, so try the block with and without it.
    """
    for match in _ARMOURED_BLOCK.finditer(text):
        if key_format := detect_armoured_key_format(*match.groups()):
            yield Finding("private_key", *match.span(), key_format)
    for match in _WRAPPED_BASE64.finditer(text):
        for group in (0, 1):
            if key_format := detect_private_key_format(
                decode_base64_lines(match[group])
            ):
                yield Finding("private_key", *match.span(group), key_format)


def _decode_hex(digits: str) -> bytes:
    return b"" if len(digits) % 2 else bytes.fromhex(digits)


def _contains_secret(blob: bytes, max_depth: int) -> bool:
    """Return whether `blob` is UTF-8 text that contains a secret.

    Hex findings are ignored because a base64-encoded hex string is usually a checksum.
    """
    try:
        text = blob.decode()
    except UnicodeDecodeError:
        return False
    return any(finding.kind != "hex" for finding in find_secrets(text, max_depth))
