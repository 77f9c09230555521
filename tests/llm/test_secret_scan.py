"""Regex patterns detect known secret formats, and novelty scoring detects the rest. All credentials are synthetic."""

import base64
import hashlib
import json
import random
import re
import string
import time
from statistics import fmean
from urllib.parse import quote

import pytest

from brinkwatch.llm import queries, secret_scan
from tests.llm.support import (
    write_corpus,
    documents,
    sort_rows,
    edge_case_documents,
    make_private_key,
    make_prose,
)
from tests.support import tuples

KEY = "q7Zx2LpV9wRt4KbN8mYc3HdF6sJg1AeU"
PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def reference_base_scan(text):
    min_length_rules = {"assign": (2, 8), "access": (0, 16), "hex": (0, 32)}
    spans = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (group, min_length)) in enumerate(
            min_length_rules.items()
        )
        for match in re.finditer(PATTERNS[kind], text)
        if len(match[group]) >= min_length
    )
    counts = (
        sum(kind_index == target_index for _, kind_index, _ in spans)
        for target_index in range(3)
    )
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_patterns(spark, tmp_path):
    texts = [
        "😀é API_KEY\" :  'abcdefgh' passwd=1234567",
        "token=token=abcdefgh secret=a password=\nabcdefghij",
        "to\N{KELVIN SIGN}en=abcdefghij",
        f"AKIA{'A' * 11} AKIA{'A' * 12} AKIA{'1' * 32} akia{'B' * 20}",
        f"{'a' * 31} {'a' * 32}pikey=abcdefgh {'A' * 40} token={'0f' * 20}",
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    actual = (
        queries.secret_findings(spark, write_corpus(tmp_path, documents=rows))
        .drop("spans", "n_novel")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_base_scan(text or "")) for doc_id, text in rows
    )


def test_only_incompressible_strings_in_sensitive_context_are_flagged_as_novel(spark):
    expected = {
        f"😀 Authorization: Bearer {KEY}": [KEY],
        f"client.setPrivateKey('{KEY}'); retryWithKey('{KEY}')": [KEY, KEY],
        f"postgres://admin:{KEY}@db.example/main": [KEY],
        f"-----BEGIN RSA PRIVATE KEY-----\n{KEY}\n{KEY[::-1]}\n-----END RSA PRIVATE KEY-----": [
            f"{KEY}\n{KEY[::-1]}"
        ],
        f"vault.secret.{KEY}": [f"vault.secret.{KEY}"],
        f"the build is called {KEY}": [],
        f"the keyboard's author wrote {KEY}": [],
        f"auth key\n{KEY}": [],
        "auth_key => YOUR_SECRET_ACCESS_TOKEN_HERE": [],
        "signingKey := loadDefaultCredentialsProvider()": [],
        f"bearer {'x' * 40}": [],
        f"key {'-' * 60}": [],
        "token = self.settings.credentials.default_provider.": [],
        "key: /usr/local/share/application/certificates/server.pem": [],
        f"key = production_server_application_{KEY}": [
            f"production_server_application_{KEY}"
        ],
        "-----BEGIN PRIVATE KEY-----\nInsertYourPrivateKeyHere\n-----END PRIVATE KEY-----": [],
    }
    actual = (
        secret_scan.find_secrets(documents(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    for (text, secrets), row in zip(expected.items(), actual, strict=True):
        assert [
            text[span.start : span.end] for span in row.spans if span.kind == "novel"
        ] == secrets, text


def full_match_recall(spark, secret_text_pairs):
    docs_df = documents(spark, enumerate(text for _, text in secret_text_pairs))
    findings = (
        secret_scan.find_secrets(docs_df, identifiers=[]).orderBy("doc_id").collect()
    )
    return fmean(
        secret
        in [text[span.start : span.end] for span in row.spans if span.kind == "novel"]
        for (secret, text), row in zip(secret_text_pairs, findings, strict=True)
    )


def embed_as_bearer_token(secret, seed):
    return (
        secret,
        f"{make_prose(seed, seed)}\nAuthorization: Bearer {secret}. {make_prose(seed + 1, 100 - seed)}",
    )


def make_jwt(rng, length):
    claims = json.dumps(
        {"sub": make_prose(rng.random(), length // 10), "iat": rng.randrange(10**10)}
    )
    parts = b'{"alg":"HS256","typ":"JWT"}', claims.encode(), rng.randbytes(32)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


@pytest.mark.parametrize("length", [24, 32, 64, 200, 512, 1600, 3200])
def test_random_keys_have_high_full_match_recall(spark, length):
    rng = random.Random(1)
    alphanumerics = string.ascii_letters + string.digits
    for alphabet in (
        "0123456789abcdef",
        "0123456789ABCDEF",
        alphanumerics,
        f"{alphanumerics}+/",
    ):
        samples = [
            embed_as_bearer_token("".join(rng.choices(alphabet, k=length)), seed)
            for seed in range(100)
        ]
        assert full_match_recall(spark, samples) >= 0.97, alphabet
    assert (
        full_match_recall(
            spark,
            [embed_as_bearer_token(make_jwt(rng, length), seed) for seed in range(100)],
        )
        >= 0.97
    )
    pem_blocks = [make_private_key(seed, length * 3 // 4) for seed in range(100)]
    assert (
        full_match_recall(
            spark, [(block.split("-----")[2].strip(), block) for block in pem_blocks]
        )
        >= 0.97
    )


def test_fully_redacts_private_keys_regardless_of_quoting(spark):
    pem_block = make_private_key(1, 1190)
    header, body, footer = re.fullmatch(r"(?s)(.*?)\n(.*)\n(.*)", pem_block).groups()
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0011"
    formatters = [
        lambda key: f"{header}\n{key}\n{footer}\nand on it goes",
        lambda key: json.dumps({"pem": f"{header}\n{key}\n{footer}\n"}),
        lambda key: f"{header}\n{key}\n{footer}".replace("\n", '\\n" +\r\n    "'),
        lambda key: f"{header}\n{fields}\n\n{key}\n{footer}",
        lambda key: f"{header}\n{key}\nthe rest was cut off",
        lambda key: json.dumps(f"{header}\n{key}\n{footer}").replace("/", "\\/"),
        *(
            lambda key, line_end=line_end: f"\n{header}\n{fields}\n\n{key}\n{footer}".replace(
                "\n", line_end
            )
            for line_end in (
                "\n# ",
                "\n  // ",
                "\n * ",
                "\n-- ",
                "\r\n> > ",
                "<br>",
                "<br />\n",
            )
        ),
    ]
    redacted_df = secret_scan.redact_secrets(
        documents(spark, enumerate(formatter(body) for formatter in formatters))
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        formatter("[SECRET]") for formatter in formatters
    ]


def test_redacts_keys_on_continuation_lines_and_in_lists(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(3)
    ]
    secret_templates = [
        "api_key:\n  {}",
        f'"client_secret":\r\n{" " * 40}"{{}}"',
        "SECRET_KEY = (\n    '{}'\n    '{}'\n)",
        "auth: >-\n  {}",
        "export AUTH=\\\n  {}",
        "<key>\n  {}\n</key>",
        "keys = ['{}', '{}', '{}', 'your_production_value']",
        "keys:\n  - {}\n  - '{}'\n  - {}",
    ]
    benign_templates = [
        "auth:\n  build: {}",
        "builds = ['{}', '{}']",
        "', '{}'",
        "The key is lost.\n{}",
    ]
    docs_df = documents(
        spark,
        enumerate(
            template.format(*keys) for template in secret_templates + benign_templates
        ),
    )
    expected = [template.replace("{}", "[SECRET]") for template in secret_templates] + [
        template.format(*keys) for template in benign_templates
    ]
    assert [
        row.text
        for row in secret_scan.redact_secrets(docs_df).orderBy("doc_id").collect()
    ] == expected


def test_escaped_keys_have_high_full_match_recall(spark):
    keys = [
        base64.b64encode(random.Random(seed).randbytes(64)).decode()
        for seed in range(100)
    ]
    for escaped in (
        [key.replace("/", "\\/") for key in keys],
        [quote(key, safe="") for key in keys],
    ):
        assert (
            full_match_recall(
                spark,
                [embed_as_bearer_token(key, seed) for seed, key in enumerate(escaped)],
            )
            >= 0.97
        )


def test_repeated_key_headers_do_not_cause_quadratic_scan():
    start_time = time.process_time()
    assert not secret_scan._PRIVATE_KEY.search(
        "-----BEGIN PRIVATE KEY----- a: " * 50_000
    )
    assert time.process_time() - start_time < 10


def test_novelty_is_ratio_of_marginal_compressed_sizes():
    scorer = secret_scan.NoveltyScorer([])
    template = f"{make_prose(1, 30)} {{}} {make_prose(2, 30)}"

    def score_novelty(candidate):
        return scorer.novelty(
            template.format(candidate),
            template.index("{"),
            template.index("{") + len(candidate),
        )

    key = random.Random(1).randbytes(400).hex()
    assert score_novelty(key) == pytest.approx(1, abs=0.1)
    assert score_novelty(key[:400] * 2) == pytest.approx(1 / 2, abs=0.1)
    assert score_novelty(key[:200] * 4) == pytest.approx(1 / 4, abs=0.1)


def test_common_corpus_identifiers_are_not_flagged(spark):
    identifier = "zqxjWvkyJxqzKwyvQzjx"
    docs_df = documents(
        spark,
        enumerate(
            [f"key = {identifier}", f"call {identifier}()", f"{identifier} again"]
        ),
    )
    assert secret_scan.find_common_identifiers(docs_df) == [identifier]
    assert (
        secret_scan.find_secrets(docs_df, identifiers=[])
        .where("size(spans) > 0")
        .count()
        == 1
    )
    assert secret_scan.find_secrets(docs_df).where("size(spans) > 0").count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"é😀 token = '{'0f' * 20}' then bearer {KEY}"),
        (2, f"AKIA{'A' * 12}."),
        (3, None),
        (4, "clean"),
    ]
    docs_df = documents(spark, rows)
    expected = [(1, "é😀 [SECRET]' then bearer [SECRET]"), (2, "[SECRET]."), *rows[2:]]
    assert sort_rows(secret_scan.redact_secrets(docs_df).collect()) == sort_rows(
        documents(spark, expected).collect()
    )


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    docs_df = documents(
        spark, [(1, f"é bearer {KEY}"), (2, "clean"), (3, None)]
    ).selectExpr("*", "-1 AS n_chars")
    assert tuples(secret_scan.redact_secrets(docs_df), "doc_id", "n_chars") == [
        (1, 17),
        (2, -1),
        (3, -1),
    ]
