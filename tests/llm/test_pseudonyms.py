"""Pseudonyms keep their format, link equal values and can be undone. All values are made up."""

from datetime import date

import pytest

from modelyard.llm import pseudonyms as P

KEY = b"made up for the test"
TEXTS = [
    "card 4111111111111111 and 4111-1111-1111-1111, account 1234567890123456",
    "call +1 (555) 010-7788 or 555-010-7788",
    "born 1984-02-29, moved 01.03.2015, met 31/12/1999",
    "from 192.168.0.1 to 8.8.8.8, mail Jane.Doe7@example.com",
    "ssn 123-45-6789",
]


@pytest.mark.parametrize("text", TEXTS)
def test_round_trip_and_format(text):
    new, count = P.pseudonymise(text, KEY)
    assert count >= 1 and new != text
    assert P.pseudonymise(new, KEY, back=True) == (text, count)
    assert P.pseudonymise(text, b"another key")[0] != new


def test_equal_values_stay_linked_and_others_apart():
    a, _ = P.pseudonymise("first 4111111111111111 here", KEY)
    b, _ = P.pseudonymise("4111111111111111", KEY)
    assert b in a and P.luhn_digit(b[:-1]) == b[-1]
    assert sorted(P.permute(x, 1000, KEY, "t") for x in range(1000)) == list(range(1000))


@pytest.mark.parametrize("value", [
    "j@example.com", "1984-02-29", "01.03.2015", "31/12/1999", "8.8.8.8", "123-45-6789", "(555) 010-7788", "+1222222",
    "12/31/1999", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "3782 822463 10005", "555-010-7788", "555.010.7788", "4111111111111111", "4111 1111 1111 1111", "1234567890123",
])
def test_every_format_is_found_alone_and_linked(value):
    alone, count = P.pseudonymise(f"so {value} it is", KEY)
    beside, _ = P.pseudonymise(f"so {value} it is, a@example.com", KEY)
    assert count == 1 and value not in alone and beside.startswith(alone)


def test_one_phone_number_stays_linked_in_every_spelling():
    found = {"".join(c for c in P.pseudonymise(v, KEY)[0] if c.isdigit())[-10:] for v in ("415-555-1234", "415.555.1234", "(415) 555-1234", "+1 (415) 555-1234")}
    assert len(found) == 1 and found != {"4155551234"}


def test_timestamps_and_undone_dates():
    for text in ("at 1985-03-12T00:00:00Z", "12/31/1999", "01/02/1999", "IBAN DE89 3704 0044 0532 0130 00, call +44 20 7946 0958"):
        new, count = P.pseudonymise(text, KEY)
        assert count >= 1 and new != text and P.pseudonymise(new, KEY, back=True) == (text, count)


def test_dates_stay_dates():
    new, _ = P.pseudonymise("2024-02-29", KEY)
    assert 1900 <= date.fromisoformat(new).year <= 2099


@pytest.mark.parametrize("text", [None, "", "version 1.2.3", "2024-13-45", "999.1.1.1", "in 1984 there were 12345 words", "hash 0a1b2c3d4e5f60718293a4b5c6d7e8f9"])
def test_other_text_stays(text):
    assert P.pseudonymise(text, KEY) == (text, 0)


def test_odd_rows(spark):
    long = "plain words " * 20_000 + "8.8.8.8"
    rows = [(1, None, "x"), (2, "", None), (3, TEXTS[0], "y"), (3, TEXTS[0], "y"), (4, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = sorted(P.pseudonymised(docs, KEY, keep=None).select("row.doc_id", "pseudonymous", "n_replaced").collect())
    assert [tuple(r) for r in got] == [(r[0], *P.pseudonymise(r[1], KEY)) for r in rows]
    assert P.pseudonymised(docs.limit(0), KEY).count() == 0
