"""Tests for PII pseudonymization. All addresses, numbers, dates and secrets are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from scoredesk.llm.feistel import FeistelCipher
from scoredesk.llm.pseudonyms import pseudonymize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_clashing_columns,
)

KEY = "made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "1234 4111 1111 1111 1111": "card",
    "BE68 5390 0754 7034 2024": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "192.0.2.17": "ipv4",
    "123-45-6789": "ssn",
    "899-99-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "555 123 4567": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "25/12/2024": "date",
    "2024-12-31T10:00:00Z": "date",
    "0001-01-01": "date",
    "1899-12-31": "date",
    "9999-12-31": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
    "ren\xe9.doe7@mail.example.org": "email",
    "REN\xc9.DOE7@MAIL.EXAMPLE.ORG": "email",
    'token = "0123456789abcdef0123456789abcdef"': "secret",
    f'token = "{"0123456789abcdef" * 20}"': "secret",
    "иван.петров@почта.рф": "email",
    "田中@例え.jp": "email",
    "stra\xdfe.\xff\xe9@example.de": "email",
}
PII_LOOKALIKES = [
    "4111111111111112",
    "41111111111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "192.0.2.256",
    "1.2.3.4.5",
    "666-45-6789",
    "123-00-6789",
    "2023-02-29",
    "version 3.0 costs 1,250.00",
    "@handle",
    "checksum 0123456789abcdef0123456789abcdef",
]


def pseudonymize_texts(spark, texts, key: str = KEY) -> list[tuple]:
    result = pseudonymize(documents(spark, texts), key)
    return [
        row[1:]
        for row in sorted(to_tuples(result.select("doc_id", "text", "pii_kinds")))
    ]


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in value
    )


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    results = pseudonymize_texts(
        spark, [f"See {value}, please." for value in VALID_PII]
    )
    assert [kinds for _, kinds in results] == [[kind] for kind in VALID_PII.values()]
    texts = (re.fullmatch(r"See (.*), please\.", text)[1] for text, _ in results)
    return dict(zip(VALID_PII, texts))


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonyms, value):
    pseudonym, kind = pseudonyms[value], VALID_PII[value]
    assert pseudonym != value
    if kind == "ipv4":
        assert [int(octet) < 256 for octet in pseudonym.split(".")] == [True] * 4
    elif kind == "secret":
        assert re.fullmatch(r'token = "[0-9a-f]+"', pseudonym) and len(
            pseudonym
        ) == len(value)
    else:
        assert shape(pseudonym) == shape(value)
    if kind == "card":
        assert passes_luhn(pseudonym.removeprefix("1234 "))
    if kind == "iban":
        pseudonym = pseudonym.removesuffix(" 2024")
        assert (
            int(
                "".join(
                    str(int(c, 36))
                    for c in pseudonym[4:].replace(" ", "") + pseudonym[:4]
                )
            )
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", pseudonyms[value])

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert get_pseudonym_digits("+1 (202) 555-0143") == "1" + get_pseudonym_digits(
        "202-555-0143"
    )
    pseudonym_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert pseudonyms["29.02.2024"] == f"{pseudonym_date:%d.%m.%Y}"
    assert pseudonyms["02/29/2024"] == f"{pseudonym_date:%m/%d/%Y}"
    email = "ren\xe9.doe7@mail.example.org"
    assert pseudonyms[email].upper() == pseudonyms[email.upper()]


def reference_permute(kind: str, symbols: list[int], radices: list[int]) -> list[int]:
    def digest(*parts: object) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    for round_index in range(10):
        seed = digest(
            digest(kind, KEY),
            round_index,
            len(symbols),
            *symbols[1 - round_index % 2 :: 2],
        )
        for i in range(round_index % 2, len(symbols), 2):
            symbols[i] = (symbols[i] + int(digest(seed, i)[:14], 16)) % radices[i]
    return symbols


def test_matches_reference_feistel_implementation(pseudonyms):
    octets = reference_permute("ipv4", [192, 0, 2, 17], [256] * 4)
    assert pseudonyms["192.0.2.17"] == ".".join(map(str, octets))
    digits = reference_permute("card", [4] + [1] * 14, [10] * 15)
    assert pseudonyms["4111111111111111"][:15] == "".join(map(str, digits))
    high, low = reference_permute("date", [0, 0], [17, 4297])
    assert pseudonyms["1900-01-01"] == str(
        date(1900, 1, 1) + timedelta(high * 4297 + low)
    )


def test_inverse_restores_card_numbers_among_other_digit_groups(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"{rng.randrange(10_000):04}" for _ in range(30)) for _ in range(30)
    ]
    pseudonymized = [text for text, _ in pseudonymize_texts(spark, texts)]
    assert sum(map(str.__ne__, texts, pseudonymized)) > 20
    restored = pseudonymize(documents(spark, pseudonymized), KEY, inverse=True)
    assert_same_rows(restored.select("doc_id", "text"), enumerate(texts))


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    other_key_results = pseudonymize_texts(spark, VALID_PII, "another made-up key")
    assert not {text for text, _ in other_key_results} & set(pseudonyms.values())


def test_pii_lookalikes_and_edge_case_texts_are_unchanged(spark):
    texts = [*PII_LOOKALIKES, *EDGE_CASE_TEXTS, "9" * 50_000, "a." * 30_000 + "@"]
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]


def test_inverse_restores_original_texts(spark, sample_dir):
    rng = random.Random(4)
    values = [*VALID_PII, *PII_LOOKALIKES]
    mixed_texts = [
        rng.choice([" ", "\n", "; "]).join(rng.choices(values, k=9)) for _ in range(40)
    ]
    rows = [*enumerate(mixed_texts), (0, mixed_texts[0]), (None, None)]
    sample_docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = with_clashing_columns(create_df(spark, "documents", rows).union(sample_docs))
    pseudonymized = pseudonymize(docs, KEY).cache()
    assert pseudonymized.columns == [*docs.columns, "pii_kinds"]
    assert pseudonymized.filter(F.size("pii_kinds") > 0).count() > 60
    restored = pseudonymize(pseudonymized, KEY, inverse=True)
    assert_same_rows(
        restored.select("doc_id", "text"), to_tuples(docs.select("doc_id", "text"))
    )
    pseudonymized.unpersist()


def test_feistel_cipher_permutes_mixed_radix_domain(spark):
    id_col = F.col("id")
    symbols = F.array(id_col % 3, F.floor(id_col / 3) % 7, F.floor(id_col / 21))
    permuted = FeistelCipher(KEY, "test")(
        symbols, F.array(F.lit(3), F.lit(7), F.lit(10))
    )
    inputs, outputs = zip(
        *to_tuples(spark.range(210).select(symbols.alias("a"), permuted.alias("b")))
    )
    assert sorted(inputs) == sorted(outputs)
    assert sum(a == b for a, b in zip(inputs, outputs)) < 6
