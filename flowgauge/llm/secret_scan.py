"""Secret scanning: regexes match recognisable credentials, and decoding validates unlabelled ones.

Long base64 or hex strings are mostly images, hashes and ids. They are reported as keys or tokens
only if their decoded content parses as one.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowgauge.llm import key_formats
from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.columns import text_or_empty

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class _Detector:
    """A candidate regex, which must behave the same in RE2 and ``re``, and a match classifier."""

    pattern: str
    kind_of: Callable[[re.Match], str | None]

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if kind := self.kind_of(match):
                yield kind, *match.span()


# Secret kinds detected by regex alone, followed by their detectors.
PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGN = _Detector(
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    lambda match: "assign" if len(match[2]) >= 6 else None,
)
_ACCESS = _Detector(r"AKIA[A-Z0-9]{16,}", lambda match: "access")
_HEX = _Detector(r"[0-9a-f]{24,}", lambda match: "hex")


def _decoded_kind(data: bytes) -> str | None:
    """Classify decoded bytes as a binary key, text with a key, token or credential, or neither."""
    if key_formats.is_private_key(data):
        return "private_key"
    if not data.isascii():
        return None
    text = data.decode()
    has_secret = any(
        any(detector.spans(text)) for detector in (_ARMOURED, _SIGNED, _ASSIGN, _ACCESS)
    )
    return "encoded_secret" if has_secret else None


def _armoured_kind(match: re.Match) -> str | None:
    # Keys inside JSON or source code have their line breaks escaped.
    lines = re.split(r"[\r\n]|\\[rn]", match[1])
    headers = [line.strip() for line in lines if ":" in line]
    data = key_formats.from_base64("".join(line for line in lines if ":" not in line))
    is_key = key_formats.is_private_key(data) or key_formats.is_encrypted_pem_key(
        headers, data
    )
    return "private_key" if is_key else None


_ARMOURED = _Detector(
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]*-[^-])*[^-]*)-----END [A-Z0-9 ]+-----",
    _armoured_kind,
)
# The suffix is optional so that a string without dots is consumed in one match, not rescanned.
_SIGNED = _Detector(
    r"eyJ[\w-]{10,}(?:\.([\w-]+)\.([\w-]+))?",
    lambda match: "signed_token" if key_formats.is_signed_token(match[0]) else None,
)
_BASE64_RUN = _Detector(
    r"[A-Za-z0-9+/_-]{20,}={0,2}",
    lambda match: _decoded_kind(key_formats.from_base64(match[0])),
)
_HEX_RUN = _Detector(
    r"[0-9A-Fa-f]{24,}",
    lambda match: None if len(match[0]) % 2 else _decoded_kind(bytes.fromhex(match[0])),
)
_DETECTORS = (_ASSIGN, _ACCESS, _HEX, _ARMOURED, _SIGNED, _BASE64_RUN, _HEX_RUN)


def _drop_nested_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Sort spans by start and drop those nested in one of the same kind, such as a PEM body."""
    max_end_by_kind = {}
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if end > max_end_by_kind.get(kind, 0):
            max_end_by_kind[kind] = end
            yield kind, start, end


def _scan(texts: pa.Array) -> pa.Array:
    """Return each text's spans. Only texts that pass the RE2 prefilter become Python strings."""
    spans_by_row = [[] for _ in range(len(texts))]
    for detector in _DETECTORS:
        has_candidate = pc.match_substring_regex(texts, detector.pattern)
        for row in pc.indices_nonzero(has_candidate).to_pylist():
            spans_by_row[row] += detector.spans(texts[row].as_py())
    return pa.array(
        [list(_drop_nested_spans(spans)) for spans in spans_by_row], pa.list_(_SPAN)
    )


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in a text.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by
    start; on ties the regex-only kinds come first, in this order:

    - ``assign``: a password, secret, token or API key assignment, from its name to the end of a
      value of six or more characters;
    - ``access``: an AWS access key id;
    - ``hex``: 24 or more lower-case hex digits;
    - ``private_key``: a PEM block, base64 or hex whose bytes parse as a private key;
    - ``signed_token``: a JWT whose header algorithm is consistent with its signature;
    - ``encoded_secret``: base64- or hex-encoded text containing any of the above except ``hex``.

    Spans of different kinds may overlap. Each row, including duplicates, is scanned independently
    without a shuffle. Null or empty text has no spans, and long text is never truncated. Empty
    input returns an empty result.
    """
    return docs.withColumn(
        "secrets", apply_kernel(_scan, text_or_empty(text_column), _SPANS_TYPE)
    )
