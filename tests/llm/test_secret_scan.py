"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest

from feedloom.llm import queries
from feedloom.llm.secret_scan import (
    BASE_KINDS,
    summarize_exposure,
    find_secrets,
    mask_secrets,
    scan_secrets,
)
from tests.helpers import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, fetch_sql_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return der(
        0x30, *(der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values)
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def ascii_armour(
    label: str,
    data: bytes,
    line_break: str = "\n",
    above: tuple = (),
    below: tuple = (),
) -> str:
    lines = [*above, *textwrap.wrap(b64(data), 64), *below]
    return line_break.join(
        [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
    )


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "made-up"}',
        b"\xfb" * signature_bytes,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


P, Q = 2**521 - 1, 2**607 - 1
RSA = integers(0, P * Q, 65537, 5, P, Q, 7, 9, 11)
RSA_ALGORITHM = der(0x30, der(6, bytes.fromhex("2a864886f70d010101")), der(5))
PKCS8 = der(0x30, der(2, b"\0"), RSA_ALGORITHM, der(4, RSA))
ENCRYPTED_PKCS8 = der(
    0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d"))), der(4, b"\xaa" * 48)
)
EC_KEY = der(0x30, der(2, b"\1"), der(4, b"\xbb" * 32))
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(b"open", b"hidden" * 8)
)
CIPHER_HEADERS = ("Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC," + "A1" * 16, "")
# An old-format key packet with a two-byte length, then a user ID and two signatures using the three new-format length encodings.
OPENPGP = (
    b"\x95\1\0\4"
    + bytes(255)
    + b"\xcd\7made-up"
    + b"\xc2\xc0\x08"
    + bytes(200)
    + b"\xc2\xff\0\0\0\5"
    + bytes(5)
)


def find_baseline_spans(text: str, assign_group: int = 2) -> list[tuple]:
    spans = [
        *(
            (*match.span(assign_group), "assign")
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ),
        *(
            (*match.span(), "access")
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            (*match.span(), "hex")
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def find_confirmed_secrets(text: str) -> list[tuple]:
    return [
        (finding.kind, finding.format, text[finding.start : finding.end])
        for finding in find_secrets(text)
        if finding.format
    ]


CONFIRMED_SECRETS = [
    ("private_key", "pkcs1", ascii_armour("RSA PRIVATE KEY", RSA)),
    ("private_key", "pkcs8", ascii_armour("PRIVATE KEY", PKCS8, line_break="\\n")),
    (
        "private_key",
        "encrypted_pkcs8",
        ascii_armour("ENCRYPTED PRIVATE KEY", ENCRYPTED_PKCS8),
    ),
    (
        "private_key",
        "openssh",
        ascii_armour("OPENSSH PRIVATE KEY", OPENSSH, line_break="\r\n  "),
    ),
    ("private_key", "dsa", b64(integers(0, P, Q, 2, 3, 4))),
    ("private_key", "sec1", EC_KEY.hex().upper()),
    (
        "private_key",
        "encrypted_pem",
        ascii_armour("RSA PRIVATE KEY", b"\xaa" * 160, above=CIPHER_HEADERS),
    ),
    (
        "private_key",
        "openpgp",
        ascii_armour(
            "PGP PRIVATE KEY BLOCK", OPENPGP, above=("Comment: é", ""), below=("=AbCd",)
        ),
    ),
    ("private_key", "pkcs8", "\n    ".join(textwrap.wrap(b64(PKCS8), 76))),
    (
        "private_key",
        "sec1",
        textwrap.fill(b64(der(0x30, EC_KEY[2:], der(0xA1, bytes(55)))), 64),
    ),
    ("signed_token", "HS256", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", "RS256", make_jwt({"alg": "RS256"}, 256)),
    ("encoded", "base64", b64(b"user=made-up password=made-up-too")),
    (
        "encoded",
        "hex",
        b64(ascii_armour("EC PRIVATE KEY", EC_KEY).encode()).encode().hex(),
    ),
]


@pytest.mark.parametrize(
    ("kind", "key_format", "secret"),
    CONFIRMED_SECRETS,
    ids=[case[1] for case in CONFIRMED_SECRETS],
)
def test_structural_validation_confirms_secrets(kind, key_format, secret):
    assert (
        find_confirmed_secrets(f"😀 see {secret} there")
        == find_confirmed_secrets(f"see\n{secret}\nthere")
        == [(kind, key_format, secret)]
    )


@pytest.mark.parametrize(
    "lookalike",
    [
        pytest.param(ascii_armour("RSA PRIVATE KEY", RSA[:-1]), id="cut short"),
        pytest.param(
            ascii_armour(
                "RSA PRIVATE KEY", integers(0, P * Q + 2, 3, 5, P, Q, 7, 9, 11)
            ),
            id="wrong primes",
        ),
        pytest.param(
            ascii_armour("PRIVATE KEY", b"put your own key here, in place of this"),
            id="placeholder",
        ),
        pytest.param(
            ascii_armour(
                "PUBLIC KEY", der(0x30, RSA_ALGORITHM, der(3, integers(P * Q, 3)))
            ),
            id="public key",
        ),
        pytest.param(b64(OPENSSH + b"x"), id="wrong nested length"),
        pytest.param(
            ascii_armour("RSA PRIVATE KEY", b"\xaa" * 152, above=CIPHER_HEADERS),
            id="half a cipher block",
        ),
        pytest.param(
            ascii_armour("PGP PUBLIC KEY BLOCK", b"\x99" + OPENPGP[1:]),
            id="public key packet",
        ),
        pytest.param(
            ascii_armour("PGP PRIVATE KEY BLOCK", OPENPGP[:-1]), id="packet cut short"
        ),
        pytest.param(
            ascii_armour("PRIVATE KEY", b"", above=("hier den Schlüssel einfügen",)),
            id="no base64",
        ),
        pytest.param(make_jwt({"alg": "HS256"}, 31), id="wrong signature size"),
        pytest.param(
            make_jwt({"alg": ["HS256"]}, 32)
            + " "
            + make_jwt({"typ": "none at all"}, 32),
            id="wrong header",
        ),
        pytest.param(b64(random.Random(1).randbytes(3000)), id="image"),
        pytest.param(b64(hashlib.sha256().hexdigest().encode()), id="checksum"),
        pytest.param(
            "Basic understanding of internationalization_and_localization", id="prose"
        ),
    ],
)
def test_structural_validation_rejects_false_positives(lookalike):
    assert find_confirmed_secrets(lookalike) == []


def test_checksum_resembling_truncated_packet_header_is_reported_as_hex():
    checksum = (b"\xc5\x10" + b"\xab" * 16 + b"\xc2\xc0").hex()
    assert find_secrets(checksum) == [("hex", 0, 40, None)]


def test_scan_matches_baseline_regexes_and_parsers(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſsword",
        "toKen",
        "Secret",
        *"=: '\"\n😀é",
        "AKIA",
        "A1" * 4,
        "abc",
        "0f" * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(2000)] + [
        secret for *_, secret in CONFIRMED_SECRETS
    ]
    texts += ["word " * 600_000 + "passwd=made-up", "Basic " + b64(b"ada:made-up")]
    findings_by_doc = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        assert [
            finding[:3]
            for finding in findings_by_doc[doc_id]
            if finding.kind in BASE_KINDS
        ] == find_baseline_spans(text)
        assert [finding[:4] for finding in findings_by_doc[doc_id]] == find_secrets(
            text
        )
    assert {
        finding.kind for findings in findings_by_doc.values() for finding in findings
    } >= {*BASE_KINDS, "basic_auth"}


def test_sample_findings_and_digests_match_baseline(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_baseline_spans(text, assign_group=0)
        )
        expected.append(
            (
                doc_id,
                *map(spans.count, BASE_KINDS),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert rows_of(queries.secret_findings(spark, sample_dir)) == expected
    assert any(row[1] for row in expected)


def test_spans_cover_full_matches_and_are_sorted_by_start_offset(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{"0f" * 12}"'),
        (2, f"AKIA{'A1' * 8}SECRET=made-up passwd=short"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 1, "assign:2:35,hex:11:35"),
        (2, 1, 1, 0, "access:0:26,assign:20:34"),
        (3, 0, 0, 0, ""),
    ]
    assert rows_of(queries.secret_findings(spark, str(tmp_path))) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


def test_masks_only_secrets_and_counts_them_in_exposure_summary(spark):
    secret_rows = [
        (1, f'é token = "{"0f" * 20}" and {b64(EC_KEY)}.'),
        (2, f"again {'0f' * 20}"),
    ]
    docs = documents(spark, [*secret_rows, *EDGE_CASE_ROWS])
    masked_rows = [(1, 'é token = "<SECRET>" and <SECRET>.'), (2, "again <SECRET>")]
    assert rows_of(mask_secrets(docs)) == rows_of(
        documents(spark, [*masked_rows, *EDGE_CASE_ROWS])
    )
    assert scan_secrets(docs).count() == docs.count()
    summary = rows_of(
        summarize_exposure(scan_secrets(docs)), "kind", "occurrences", "first_doc_id"
    )
    assert summary == [("assign", 1, 1), ("hex", 2, 1), ("private_key", 1, 1)]


@pytest.mark.parametrize(
    "bait",
    [
        "-----BEGIN A-----",
        "eyJhbGciOiJIUzI1NiJ9.",
        "token   ",
        "Basic ",
        "0",
        "ey",
        "z" * 60 + "\n",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(bait):
    start_time = time.process_time()
    find_secrets(bait * 100_000)
    assert time.process_time() - start_time < 10


def test_empty_table(spark):
    assert (
        scan_secrets(documents(spark, [])).collect()
        == mask_secrets(documents(spark, [])).collect()
        == []
    )
