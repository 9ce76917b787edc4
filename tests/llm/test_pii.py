"""Test the fixed PII patterns against Python's ``re``, and bootstrapping on synthetic contexts.

All addresses, numbers and identifiers here are synthetic.
"""

import random
import re

from aquatally.llm import pii
from aquatally.llm.pii import BootstrapConfig, detect_pii, redact_pii
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# "dial" precedes international numbers and a few local ones. Those local numbers also follow
# "fax", along with one that appears in no other context. "the" precedes arbitrary words.
LOCAL_PHONE_NUMBERS = [f"030 555-01{n}" for n in range(10, 19)]
SYNTHETIC_PII_TEXTS = [
    *(f"{generate_text(n, 2)}. Dial: +49 30 555 02{n:02d}" for n in range(40)),
    *(f"😀 dial {number}" for number in LOCAL_PHONE_NUMBERS),
    *(f"fax {number}" for number in [*LOCAL_PHONE_NUMBERS, "0800/55512"]),
    *(f"the user{n}@mail.example the end the rest the most" for n in range(5)),
    "the model X-2000",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(spark, texts, **options):
    detections = detect_pii(documents(spark, enumerate(texts)), **options)
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in detections.collect()
    }


def collect_learned_pii(spark, texts, **options):
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, spans in collect_spans_by_id(spark, texts, **options).items()
        for kind, start, end in spans
        if kind not in RULES
    }


def test_base_spans_match_reference_regexes(spark):
    parts = [*"..  --+@@()é😀a_0", "1.2", "255", "256", "007", "b.c", "+1 555 0100"]
    parts.append("4111 1111 1111 1111")
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0." * 3 + "0" * 40,
        "+1 10.20.30.40@a.b",
    ]
    spans_by_id = collect_spans_by_id(spark, texts)
    assert {span[0] for spans in spans_by_id.values() for span in spans} >= RULES.keys()
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span[0] in RULES
        ] == reference_spans(text), text


def test_handles_long_runs_and_many_matches(spark):
    texts = ["1 " * 100_000 + "1a", "a" * 200_000 + " @", "a@b" + ".c" * 50_000]
    spans_by_id = collect_spans_by_id(spark, [*texts, "é a@b.c " * 20_000])
    assert [len(spans_by_id[doc_id]) for doc_id in range(4)] == [0, 0, 1, 20_000]
    assert spans_by_id[3][-1] == ("email", 159_994, 159_999)


def test_bootstrap_propagates_one_pattern_per_iteration(spark, monkeypatch):
    first_iteration = {("phone_like", number) for number in LOCAL_PHONE_NUMBERS}
    assert (
        collect_learned_pii(
            spark, SYNTHETIC_PII_TEXTS, bootstrap=BootstrapConfig(iterations=1)
        )
        == first_iteration
    )
    monkeypatch.setattr(pii, "_MAX_BROADCAST_CUES", 0)
    assert collect_learned_pii(spark, SYNTHETIC_PII_TEXTS) == first_iteration | {
        ("phone_like", "0800/55512")
    }


def test_learns_new_pii_kind_from_custom_seeds(spark):
    accounts = [f"AC-{n}000" for n in range(6)]
    seeds = spark.createDataFrame(
        [("account", value) for value in accounts[:4]], ["kind", "value"]
    )
    texts = [f"paid from account {value}." for value in accounts] + ["flight AC-7000"]
    assert collect_learned_pii(spark, texts, seeds=seeds) == {
        ("account_like", value) for value in accounts
    }


def test_learns_identifiers_of_any_length_without_truncation(spark):
    # Synthetic secrets: short PINs, long tokens and long sequences of digit groups.
    seed_values = ["1234", "907", "55012", "k3" * 100]
    unseen_values = [
        "4821",
        "t0" * 2_000,
        " ".join(["12"] * 14),
        ".".join(["987"] * 14),
    ]
    seeds = spark.createDataFrame(
        [("secret", value) for value in seed_values], ["kind", "value"]
    )
    texts = [
        f"unlock with {value} 2nd time" for value in seed_values * 3 + unseen_values
    ]
    expected = {("secret_like", value) for value in seed_values + unseen_values}
    assert collect_learned_pii(spark, [*texts, "room 7781"], seeds=seeds) == expected


def test_redaction_replaces_only_pii_spans(spark):
    text = "\ufeff😀 a@b.example, +1 10.20.30.40 55\ufeff or 4111-1111-1111-1111"
    docs = documents(spark, [*EDGE_CASE_ROWS, (7, text), (7, text), (None, "9.9.9.9")])
    redacted = "\ufeff😀 [EMAIL], [PHONE]\ufeff or [CARD]"
    expected = documents(
        spark, [*EDGE_CASE_ROWS, (7, redacted), (7, redacted), (None, "[IP]")]
    )
    assert_same_rows(redact_pii(docs), expected)


def test_empty_table_produces_no_spans(spark):
    assert collect_spans_by_id(spark, []) == {}
