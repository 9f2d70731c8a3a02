"""Structural validation of candidate private keys and signed tokens."""

import base64
import json
import re

# Tags of the ASN.1 types used in key encodings (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# The OpenPGP secret key packet tag and its valid leading version bytes (RFC 9580).
_SECRET_KEY_PACKET = 5
_KEY_VERSIONS = (b"\3", b"\4", b"\5", b"\6")

# Line endings may be escaped, as in source code or JSON string literals.
_LINE_END = re.compile(r"[\r\n]|\\[nr]")
_FILLER = re.compile(r"[\s\\]")
_CHECKSUM_LINE = re.compile(r"=[A-Za-z0-9+/]{4}")
_CIPHER_HEADER = re.compile(r"DEK-Info: [\w-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")

# Valid signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
_RSA_SIZES = range(128, 1025)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": _RSA_SIZES
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def decode_base64_lines(text: str) -> bytes:
    """Decode line-wrapped base64, skipping header and checksum lines."""
    lines = (_FILLER.sub("", line) for line in _LINE_END.split(text) if ":" not in line)
    return from_base64(
        "".join(line for line in lines if not _CHECKSUM_LINE.fullmatch(line))
    )


def detect_armoured_key_format(label: str, body: str) -> str | None:
    """Return the format of the private key between the BEGIN and END lines, or None if it is not recognised.

    A fully encrypted key can't be parsed, so only its length is checked: it must be a multiple of the IV (block) size.
    """
    blob = decode_base64_lines(body)
    if (
        blob
        and label.endswith("PRIVATE KEY")
        and (cipher_match := _CIPHER_HEADER.search(body))
    ):
        return (
            None if len(blob) % len(bytes.fromhex(cipher_match[1])) else "encrypted_pem"
        )
    return detect_private_key_format(blob)


def detect_private_key_format(blob: bytes) -> str | None:
    """Return the private key format that matches all of `blob`, or None (e.g. for certificates and public keys)."""
    if blob.startswith(_OPENSSH_MAGIC):
        return (
            "openssh" if _is_openssh_body(blob.removeprefix(_OPENSSH_MAGIC)) else None
        )
    packets = _parse_openpgp_packets(blob)
    if (
        len(packets) > 1
        and packets[0][0] == _SECRET_KEY_PACKET
        and packets[0][1].startswith(_KEY_VERSIONS)
    ):
        return "openpgp"
    outer = _parse_der_items(blob)
    items = (
        _parse_der_items(outer[0][1])
        if [tag for tag, _ in outer] == [_SEQUENCE]
        else []
    )
    tags = [tag for tag, _ in items]
    values = [value for _, value in items]
    if tags[:9] == [_INTEGER] * 9:
        modulus, prime1, prime2 = (int.from_bytes(values[index]) for index in (1, 4, 5))
        return (
            "pkcs1"
            if min(modulus, prime1, prime2) > 1 and modulus % (prime1 * prime2) == 0
            else None
        )
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa"
    if (
        tags[:2] == [_INTEGER, _OCTET_STRING]
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "sec1"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]
        and _parse_algorithm_oid(values[1])
        and _parse_der_items(values[2])
    ):
        return "pkcs8"
    if tags == [_SEQUENCE, _OCTET_STRING] and _parse_algorithm_oid(
        values[0]
    ).startswith(_PASSWORD_SCHEMES):
        return "encrypted_pkcs8"
    return None


def detect_signing_algorithm(header: str, payload: str, signature: str) -> str | None:
    """Return the `alg` from a token's JSON header if the payload decodes and the signature size is valid for it."""
    try:
        algorithm = json.loads(from_base64(header))["alg"]
        valid_sizes = _SIGNATURE_SIZES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return (
        algorithm
        if from_base64(payload) and len(from_base64(signature)) in valid_sizes
        else None
    )


def _parse_der_items(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER items into (tag, content) pairs. Return [] unless they span exactly `data`."""
    items, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            width = length - 0x80
            if not 1 <= width <= 4:
                return []
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
        items.append((tag, data[offset : offset + length]))
        offset += length
    return items if offset == len(data) else []


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse old- or new-format packets into (tag, content) pairs. Return [] unless they span exactly `data`."""
    packets, offset = [], 0
    while offset + 2 <= len(data) and data[offset] & 0x80:
        header = data[offset]
        length_bytes = data[offset + 1 : offset + 6]
        if not header & 0x40:
            tag, width = header >> 2 & 0x0F, 1 << (header & 3)
            length = int.from_bytes(length_bytes[:width])
        elif length_bytes[0] < 192:
            tag = header & 0x3F
            width = 1
            length = length_bytes[0]
        elif length_bytes[0] < 224:
            tag = header & 0x3F
            width = 2
            length = int.from_bytes(length_bytes[:2]) - (192 << 8) + 192
        elif length_bytes[0] == 255:
            tag = header & 0x3F
            width = 5
            length = int.from_bytes(length_bytes[1:])
        else:
            return []
        offset += 1 + width
        if offset > len(data):
            return []
        packets.append((tag, data[offset : offset + length]))
        offset += length
    return packets if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    items = _parse_der_items(identifier)
    return items[0][1] if items and items[0][0] == _OBJECT_ID else b""


def _is_openssh_body(body: bytes) -> bool:
    """Check for cipher, KDF, KDF options, a key count of 1, public key and private key. Strings are length-prefixed."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(body[offset : offset + 4])
        return offset

    count_offset = skip_strings(0, 3)
    return body[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_strings(
        count_offset + 4, 2
    ) == len(body)
