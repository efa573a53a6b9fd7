"""Secret scanning: pattern matches, plus candidates confirmed by their structure.

Patterns find assigned passwords, access keys and long hex strings.  Encoded
candidates are decoded and reported only when the bytes parse as what they
claim to be: signed web tokens, DER keys, or OpenSSH keys.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from itertools import accumulate

from pyspark.sql import DataFrame

from claimflow.llm.texts import map_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Between the lines of a block: a line break, also one written as backslash-n, and blanks around it.
BREAK = r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
#: Base64 as one run, or as the lines of one block; hex of either case.
ENCODED = re.compile(rf"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nr])|(?<=\\n))[A-Za-z0-9+/]{{40,}}(?:{BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
LINE_BREAK = re.compile(BREAK)
HEX_ANY_CASE = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}(?![0-9A-Fa-f])")
OPENSSH_MAGIC = b"openssh-key-v1\0"
OPENSSH_START = base64.b64encode(OPENSSH_MAGIC).decode()
KINDS = ("assign", "access", "hex", "jwt", "der_key", "openssh_key")


def decode64(text: str) -> bytes | None:
    """Bytes of a base64 or base64url text, padded or not; None if it is neither."""
    text = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER values that fill ``data`` exactly; None if lengths don't nest."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence laid out as a private key.

    RSA keys hold a version and eight integers, EC keys the version 1 and an
    octet string, wrapped keys (PKCS#8) a version, an algorithm and an octet
    string.
    """
    outer = der_items(data) if data[:1] == b"\x30" else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != 0x02:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:2] == [0x02, 0x30]:
        algorithm = der_items(inner[1][1])
        return tags[2:3] == [0x04] and bool(algorithm) and algorithm[0][0] == 0x06
    return (len(tags) >= 9 and set(tags[:9]) == {0x02}) or (tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01")


def openssh_size(data: bytes) -> int | None:
    """Bytes of the OpenSSH key that ``data`` starts with; None if it is cut off."""
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    n_keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    for _ in range(n_keys + 1):  # the public keys, then all private ones together
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else None


def is_openssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH key: the magic, then length-prefixed cipher, method and options."""
    if not data.startswith(OPENSSH_MAGIC):
        return False
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data)


def is_token_header(text: str) -> bool:
    """Whether the text decodes to the JSON header of a signed token."""
    try:
        header = json.loads(decode64(text) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def key_kind(data: bytes | None) -> str | None:
    if not data:
        return None
    return "der_key" if is_der_key(data) else "openssh_key" if is_openssh_key(data) else None


def key_size(start: str) -> int | None:
    """Bytes of the DER value that the base64 text starts with, by its own length field."""
    head = decode64(start[:8]) or b""
    if len(head) < 6 or head[0] != 0x30:
        return None
    size = head[1] & 0x7F if head[1] >= 0x80 else 0
    return 2 + size + int.from_bytes(head[2:2 + size], "big") if size else 2 + head[1]


def block_keys(start: int, block: str) -> list[tuple[int, str, int]]:
    """Keys in a block of base64 lines that starts at ``start`` of its text.

    A key begins and ends with a line.  Other lines may stand before and after
    it, such as a word of the text or another key, so its own length field
    tells where a DER key ends.
    """
    if is_der_key(decode64(LINE_BREAK.sub("", block)) or b""):
        return [(start, "der_key", start + len(block))]
    breaks = list(LINE_BREAK.finditer(block))
    begins, ends = [0, *(m.end() for m in breaks)], [*(m.start() for m in breaks), len(block)]
    joined = "".join(block[b:e] for b, e in zip(begins, ends)).rstrip("=")
    places = [0, *accumulate(e - b for b, e in zip(begins, ends))]  # of the lines in the joined text
    line_after = {min(place, len(joined)): i for i, place in enumerate(places)}
    spans, upto = [], 0
    for i, (begin, place) in enumerate(zip(begins, places)):
        if place < upto:
            continue
        if joined.startswith(OPENSSH_START, place):
            rest = joined[place:]
            data = decode64(rest[:-1] if len(rest) % 4 == 1 else rest) or b""
            end = place + -(-(openssh_size(data) or len(data)) * 4 // 3)
            end = end if end in line_after else len(joined)
        elif size := key_size(joined[place:place + 8]):
            end = place + -(-size * 4 // 3)
            data = decode64(joined[place:end]) if end in line_after else None
        else:
            continue
        if end in line_after and (kind := key_kind(data)):
            spans.append((start + begin, kind, start + ends[line_after[end] - 1]))
            upto = end
    return spans


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """Pattern matches as (start, kind, end) in characters, leftmost and non-overlapping per kind."""
    spans = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[int, str, int]]:
    """Encoded candidates whose decoded structure parses."""
    spans = []
    if "eyJ" in text:
        spans += [(m.start(), "jwt", m.end()) for m in TOKEN.finditer(text) if is_token_header(m[1])]
    for m in ENCODED.finditer(text):
        spans += block_keys(m.start(), m[0])
    for m in HEX_ANY_CASE.finditer(text):
        if len(m[0]) % 2 == 0 and (kind := key_kind(bytes.fromhex(m[0]))):
            spans.append((m.start(), kind, m.end()))
    return spans


def join_spans(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` by start, then kind in the order of ``KINDS``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def scan_text(text: str) -> tuple[int, int, int, str, str]:
    """Counts per pattern, the digest of the pattern spans, and all spans."""
    base = base_spans(text)
    kinds = [kind for _, kind, _ in base]
    joined = join_spans(base)
    return (kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
            hashlib.sha256(joined.encode()).hexdigest(), join_spans(base + confirmed_spans(text)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts, digest of the pattern matches, and all spans.

    Spans are in characters, end exclusive.  A null text has none, like an
    empty one.  Repeated rows each get their row; other columns are ignored.
    """
    return map_texts(docs, scan_text, {"n_assign": "long", "n_access": "long", "n_hex": "long",
                                       "base_sha256": "string", "spans": "string"})
