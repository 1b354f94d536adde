"""Tests for secret scanning against a pure-Python reference. All keys, passwords, users and hosts are fake."""

import random
import re
from hashlib import sha256

from cornerwise.llm import queries, queries_sql
from cornerwise.llm.credentials import (
    KINDS,
    WEAK_PATTERNS,
    find_credentials,
    find_secret_spans,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import read_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0123456789/madeUp0123456789+MadeUp"
FAKE_HEX_TOKEN = "0123456789abcdef0123"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_base_matches(text: str) -> list[tuple]:
    """Return a sorted list of `(start, rank, end, role)` tuples, one per base pattern match."""
    assignments = [
        match
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(match[2]) >= 12
    ]
    access_key_ids = [
        match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
    ]
    hex_tokens = [
        match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
    ]
    ranked_matches = enumerate(
        [
            (assignments, "secret"),
            (access_key_ids, "identifier"),
            (hex_tokens, "secret"),
        ]
    )
    return sorted(
        (match.start(), rank, match.end(), role)
        for rank, (matches, role) in ranked_matches
        for match in matches
    )


def reference_spans(text: str, max_gap: int) -> list[dict]:
    """Compute the expected spans by brute force, comparing each secret with every other candidate in the text."""
    base_matches = reference_base_matches(text)
    weak_matches = [
        (match.start(1), KINDS.index(spec.kind), match.end(), spec.role)
        for spec in WEAK_PATTERNS
        for match in re.finditer(spec.pattern, text, re.ASCII)
        if len(match[1]) >= spec.least
    ]
    scope_boundaries = [
        match.start()
        for match in re.finditer(
            r"\n[ \t\r]*(\n|\[[^\]\n]*\]|```|---)|\}\s*,?\s*\{", text
        )
    ]
    candidates = sorted(base_matches + weak_matches)
    secrets = [span for span in candidates if span[3] == "secret"]
    outer_spans = [
        span
        for span in candidates
        if not any(secret < span and secret[2] >= span[2] for secret in secrets)
    ]
    linked = set()
    for secret in (span for span in outer_spans if span[3] == "secret"):
        nearest_by_role = {}
        for gap, other in sorted(
            (max(other[0] - secret[2], secret[0] - other[2]), other)
            for other in outer_spans
        ):
            first, last = sorted([secret[0], other[0]])
            if (
                other[3] != "secret"
                and 0 <= gap <= max_gap
                and not any(first <= offset < last for offset in scope_boundaries)
            ):
                nearest_by_role.setdefault(other[3], other)
        if "identifier" in nearest_by_role or (
            nearest_by_role and KINDS[secret[1]] in ("assign", "password")
        ):
            linked |= {secret, *nearest_by_role.values()}
    reported = sorted({*base_matches, *linked})
    return [
        {
            "kind": KINDS[span[1]],
            "start": span[0],
            "end": span[2],
            "is_linked": span in linked,
        }
        for span in reported
    ]


def test_reports_weak_candidates_only_when_linked(spark):
    cases = {
        "user = ada": [],
        "password = hunter2": [],
        f"Ж {FAKE_SECRET_KEY} alone": [],
        "see https://db.example/a as user: ada": [],
        f"https://files.example/x has the checksum {FAKE_SECRET_KEY}": [],
        f"https://git.example/commit/{FAKE_HEX_TOKEN}": [("hex", FAKE_HEX_TOKEN)],
        "user: ada\npassword: ${PASSWORD}": [],
        "user: ada\n\npassword: hunter2": [],
        "[one]\nuser=ada\n[two]\npwd=hunter2": [],
        '[{"user": "ada"}, {"pwd": "hunter2"}]': [],
        f"user=ada{' ' * 297}pwd=hunter2": [],
        f"user=ada{' ' * 296}pwd=hunter2": [("user", "ada"), ("password", "hunter2")],
        f"\U0001f94a {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "user=far user=near pwd=hunter2": [("user", "near"), ("password", "hunter2")],
        "sql://ada:p!w@db.example:5432/x": [
            ("user", "ada"),
            ("password", "p!w"),
            ("endpoint", "db.example:5432/x"),
        ],
        f"host: db.example TOKEN='{FAKE_HEX_TOKEN}'": [
            ("endpoint", "db.example"),
            ("assign", f"TOKEN='{FAKE_HEX_TOKEN}"),
            ("hex", FAKE_HEX_TOKEN),
        ],
        "token=secret: abcdefghijklmnop": [],
        "toKen=abcdefghijkl to\u212aen=abcdefghijkl token=abcdefghijk": [
            ("assign", "toKen=abcdefghijkl")
        ],
        f"{FAKE_ACCESS_KEY_ID[:17]} {FAKE_ACCESS_KEY_ID[:18]} {FAKE_HEX_TOKEN[:15]}": [
            ("access", FAKE_ACCESS_KEY_ID[:18])
        ],
    }
    spans_by_doc = dict(
        find_secret_spans(make_documents(spark, enumerate(cases))).collect()
    )
    for n, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[n]
        ] == expected, text


def test_each_config_profile_yields_separate_credential(spark):
    text = f"[a]\nid = {FAKE_ACCESS_KEY_ID}\nsecret_access_key = {FAKE_SECRET_KEY}\n[b]\nlogin: bea\npasswd: {FAKE_HEX_TOKEN}\nserver: db.example"
    credentials = [
        [
            span and text[span["start"] : span["end"]]
            for span in (row["identifier"], row["secret"], row["endpoint"])
        ]
        for row in collect_rows(find_credentials(make_documents(spark, [(1, text)])))
    ]
    assert sorted(credentials) == [
        [FAKE_ACCESS_KEY_ID, FAKE_SECRET_KEY, None],
        ["bea", f"passwd: {FAKE_HEX_TOKEN}", "db.example"],
    ]


def test_links_xml_cli_and_netrc_credentials_but_ignores_prose(spark):
    texts = [
        "<db>\n <Host>db.example</Host>\n <username>ada</username>\n <password> hunter2 </password>\n</db>",
        "client --host db.example --user ada --password 'hunter2' --verbose",
        "machine db.example\n  login ada\n  password hunter2",
        "<username>ada</username> <password>${env.PASSWORD}</password>",
        "client --host db.example --user ada --password --verbose",
        "the machine needs login and password first",
    ]
    credentials = [
        (doc_id, *(texts[doc_id][span.start : span.end] for span in spans))
        for doc_id, *spans in find_credentials(
            make_documents(spark, enumerate(texts))
        ).collect()
    ]
    assert sorted(credentials) == [
        (doc_id, "hunter2", "ada", "db.example") for doc_id in range(3)
    ]


def test_spans_match_brute_force_reference(spark, at_any_size):
    rng = random.Random(5)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        "ASIA" + FAKE_ACCESS_KEY_ID[4:],
        "user=",
        "Login: '",
        "pwd=",
        "token = ",
        'API_KEY":"',
    ]
    fragments += ["host=", "a://", "ada", "hunter2", "db.example", ":", "@"]
    fragments += [
        "<pwd>",
        "<user>",
        "</",
        "--user ",
        "--token ",
        "machine db.example login ada password ",
    ]
    fragments += ["\n\n", "\n[x]", "},{", "\U0001f94a", "é", "\n", *[" "] * 12]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(None, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}")] * 40 + [
        (9006, "user=ada"),
        (9006, "pwd=hunter2"),
    ]
    expected = [(doc_id, reference_spans(text or "", 25)) for doc_id, text in rows]
    assert {
        span["kind"] for _, spans in expected for span in spans if span["is_linked"]
    } == set(KINDS)
    assert_rows(
        find_secret_spans(with_clashing_columns(make_documents(spark, rows)), reach=25),
        expected,
    )


def test_scans_long_texts_fully_without_quadratic_pairing(spark):
    long_prefixes = [
        "a" * 1_000_000,
        "token" + " " * 1_000_000,
        "Az" * 500_000,
        "://" * 300_000,
        "\n[" * 300_000,
    ]
    rows = [
        (0, "é user=ada pwd=hunter2 " * 20_000),
        *(
            (n, f"{prefix} {FAKE_ACCESS_KEY_ID}")
            for n, prefix in enumerate(long_prefixes, 1)
        ),
    ]
    result_df = find_secret_spans(make_documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)", "array_max(spans.end)"
    )
    assert_rows(
        result_df,
        [
            (n, span_count, len(text.rstrip()))
            for (n, text), span_count in zip(rows, [40_000, 2, 1, 1, 1, 1])
        ],
    )


def test_empty_input_returns_no_secrets(spark):
    assert (
        collect_rows(find_secret_spans(make_documents(spark, [])))
        == collect_rows(find_credentials(make_documents(spark, [])))
        == []
    )


def test_corpus_scan_matches_python_and_sql_references(spark, data_dir):
    result_df = queries.secret_spans(spark, data_dir)
    expected = []
    for row in read_rows(data_dir, "documents"):
        serialized_spans = ",".join(
            f"{KINDS[rank]}:{start}:{end}"
            for start, rank, end, _ in reference_base_matches(row["text"] or "")
        )
        expected.append(
            (
                row["doc_id"],
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(serialized_spans for *_, serialized_spans in expected)
    assert_rows(result_df.select("doc_id", "base_sha256", "spans"), expected)
    counts_df = result_df.select("doc_id", "n_assign", "n_access", "n_hex")
    assert_matches_sql(counts_df, queries_sql.BASE_SECRET_COUNTS, data_dir)
