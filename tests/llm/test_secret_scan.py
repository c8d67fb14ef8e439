"""Test secret scanning. All keys, tokens and passwords in this module are synthetic."""

import base64
import json
import random
import re
import time
from hashlib import sha256

from flowgauge.llm import plans
from flowgauge.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns

RANDOM_BYTES = random.Random(1).randbytes(4_096)


def _encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def _encode_base64(data):
    return base64.b64encode(data).decode()


def _encode_pem(data, label="PRIVATE KEY", headers=""):
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def _make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def _encode_ssh_fields(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


RSA_KEY = _encode_der(
    0x30, _encode_der(2, b"\0"), *[_encode_der(2, RANDOM_BYTES[:129])] * 8
)
ED25519_ALGORITHM_ID = _encode_der(0x30, _encode_der(6, bytes.fromhex("2b6570")))
PKCS8_KEY = _encode_der(
    0x30,
    _encode_der(2, b"\0"),
    ED25519_ALGORITHM_ID,
    _encode_der(4, _encode_der(4, RANDOM_BYTES[:32])),
)
EC_KEY = _encode_der(
    0x30,
    _encode_der(2, b"\1"),
    _encode_der(4, RANDOM_BYTES[:32]),
    _encode_der(0xA0, _encode_der(6, RANDOM_BYTES[:8])),
)
PBES2_ALGORITHM_ID = _encode_der(
    0x30, _encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + _encode_ssh_fields(b"none", b"none", b"") + (1).to_bytes(4)
)
OPENSSH_HEADER += _encode_ssh_fields(RANDOM_BYTES[:51], RANDOM_BYTES[:136])
ENCRYPTED_PEM_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"

VALID_SECRETS = {
    _encode_pem(RSA_KEY, "RSA PRIVATE KEY"): "private_key",
    _encode_pem(RSA_KEY).replace("\n", "\\n"): "private_key",
    _encode_pem(PKCS8_KEY): "private_key",
    _encode_pem(OPENSSH_HEADER, "OPENSSH PRIVATE KEY").replace(
        "\n", "\r\n  "
    ): "private_key",
    _encode_pem(
        _encode_der(0x30, PBES2_ALGORITHM_ID, _encode_der(4, RANDOM_BYTES[:96]))
    ): "private_key",
    _encode_pem(RANDOM_BYTES[:128], headers=ENCRYPTED_PEM_HEADERS): "private_key",
    _encode_base64(EC_KEY): "private_key",
    PKCS8_KEY.hex().upper(): "private_key",
    _encode_base64(json.dumps({"kty": "OKP", "d": "x" * 43}).encode()): "private_key",
    _make_jwt({"alg": "HS256"}, 32): "signed_token",
    _make_jwt({"typ": "JWT", "alg": "RS512"}, 256): "signed_token",
    _encode_base64(b"db_password = correct-horse"): "encoded_secret",
    _encode_base64(_encode_pem(RSA_KEY).encode()): "encoded_secret",
    f"AKIA{'Q' * 16}".encode().hex(): "encoded_secret",
}
FALSE_POSITIVES = [
    _encode_pem(RANDOM_BYTES[:600]),
    _encode_pem(RSA_KEY[:-1]),
    _encode_pem(RSA_KEY[:8] + b"\x05" + RSA_KEY[9:]),
    _encode_pem(
        _encode_der(0x30, ED25519_ALGORITHM_ID, _encode_der(3, RANDOM_BYTES[:33])),
        "PUBLIC KEY",
    ),
    _encode_pem(
        _encode_der(0x30, ED25519_ALGORITHM_ID, _encode_der(4, RANDOM_BYTES[:32]))
    ),
    _encode_pem(OPENSSH_HEADER[:-3]),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    _make_jwt({"alg": "HS256"}, 31),
    _make_jwt({"alg": "none"}, 32),
    _make_jwt({"alg": ["HS256"]}, 32),
    _encode_base64(b'{"a":' + b"[" * 100_000),
    _encode_base64(RANDOM_BYTES),
    _encode_base64(generate_prose(1, 40).encode()),
    RANDOM_BYTES[:33].hex()[1:],
]


def test_structural_validation_separates_secrets_from_false_positives(spark):
    texts = [
        f"😀 see «{candidate}» there"
        for candidate in [*VALID_SECRETS, *FALSE_POSITIVES]
    ]
    actual = [
        [tuple(span.values()) for span in spans if span["kind"] not in PATTERN_KINDS]
        for _, spans in collect_sorted_rows(
            scan_secrets(make_documents_df(spark, texts)).select("doc_id", "secrets")
        )
    ]
    expected = [[(kind, 7, 7 + len(secret))] for secret, kind in VALID_SECRETS.items()]
    assert actual == expected + [[]] * len(FALSE_POSITIVES)


def _find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    pattern_specs = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(pattern_specs)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_pattern_spans_match_python_reference(spark, folder_of, sample_texts):
    rng = random.Random(2)
    parts = "ToKen token= api_key: apikey ſecret= toKen= : = ' \" abc AKIA AKIA0123 é😀".split()
    parts += [" ", "\n", "0123456789ab", "0123456789AB"]
    texts = [
        *sample_texts,
        *VALID_SECRETS,
        *("".join(rng.choices(parts, k=60)) for _ in range(300)),
    ]
    rows = collect_sorted_rows(plans.secret_spans(spark, folder_of(texts)))
    for text, (_, *counts, digest, all_spans) in zip(texts, rows, strict=True):
        spans = _find_pattern_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        assert digest == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == spans
    assert all(sum(row[column] for row in rows) > 20 for column in (1, 2, 3))


def test_scans_long_adversarial_inputs_in_linear_time(spark):
    fillers = [
        "eyJ",
        "a",
        "token ",
        "-----BEGIN A-----",
        "-----BEGIN A-----" + "a-" * 300_000,
    ]
    texts = [
        filler * (1_000_000 // len(filler)) + " passwd=hunter22" for filler in fillers
    ]
    start_time = time.monotonic()
    for row in scan_secrets(make_documents_df(spark, texts)).collect():
        assert tuple(row.secrets[-1]) == ("assign", len(row.text) - 15, len(row.text))
    assert time.monotonic() - start_time < 60


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = make_documents_df(
        spark, ["secret=abcdef"] * 2 + [None, ""], ids=[1, 1, None, 2]
    )
    scanned_df = scan_secrets(
        with_conflicting_columns(docs).withColumnRenamed("key", "secrets")
    )
    end_offsets = collect_sorted_rows(scanned_df.select("doc_id", "secrets.end"))
    assert end_offsets == [(None, []), (1, [13]), (1, [13]), (2, [])]
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
