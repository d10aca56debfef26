"""All personal data here are made up for the tests."""
import re

from shelfspark.llm.pseudonyms import _luhn, permute, pseudonymise, pseudonymised

KEY = b"test key"


def test_permutation_is_one_to_one():
    assert sorted(permute(i, 1000, KEY) for i in range(1000)) == list(range(1000))


def test_formats_and_links_are_kept():
    text = "Ann.b7@mail.example +1 (705) 555-6638 10.20.30.40 4539 5787 6362 1486 1999-02-28 078-05-1120 DE89 3704 0044 0532 0130 00"
    new, counts = pseudonymised(text, KEY)
    assert counts == dict.fromkeys(("email", "phone", "ip", "card", "date", "ssn", "iban"), 1)
    shape = lambda s: re.sub("[0-9]+", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", s)))
    assert shape(new) == shape(text)
    assert not set(re.findall(r"[0-9]{4,}|[a-z]+\.b7", new)) & {"4539", "5787", "6638"}
    assert _luhn(re.search(r"[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}", new)[0].replace(" ", ""))
    again, _ = pseudonymised("call 705-555-6638, ann.b7@mail.example", KEY)
    assert re.sub(r"\D", "", again)[:10] == re.sub(r"\D", "", new.split("@")[1].split("+1")[1])[:10]
    assert new.split("@")[0].lower() in again
    assert pseudonymised(text, b"other")[0] != new


def test_what_is_not_personal_stays():
    for text in ("4539 5787 6362 1487", "1.2.3", "300.1.1.1", "2023-13-45", "version 10.2", "in 2024 we had 1234567 books",
                 "0a1b2c3d4e5f60718293a4b5c6d7e8f9", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "", None):
        assert pseudonymised(text, KEY) == (text, {})


def test_rows_and_columns_are_kept(table):
    rows = [(1, "a@b.example", "x", 9), (2, None, None, None), (None, "é" * 100_000, "y", 1), (1, "a@b.example", "x", 9)]
    got = pseudonymise(table(rows, "doc_id long, text string, `odd name` string, n_replaced int"), KEY)
    assert got.columns == ["doc_id", "text", "odd name", "n_replaced"]
    out = got.collect()
    assert len(out) == 4 and sorted(r.n_replaced for r in out) == [0, 0, 1, 1]
    assert len({r.text for r in out if r.doc_id == 1}) == 1
    assert pseudonymise(table([], "text string"), KEY).count() == 0


def test_common_written_forms_are_replaced():
    for text, kept in (("+33 6 12 34 56 78", "+33 "), ("06 12 34 56 78", "0"), ("0033 6 12 34 56 78", "0033 "), ("+33 (0)6 12 34 56 78", "+33 (0)"),
                       ("020 7946 0958", "0"), ("(020) 7946 0958", "(0"), ("0612345678", "0"), ("1980-05-06T00:00", ""),
                       ("AT61 1904 3002 3457 3201 EUR", "AT")):
        new, counts = pseudonymised(f"see {text}, please", KEY)
        assert sum(counts.values()) == 1 and new.startswith(f"see {kept}") and text not in new, text
        assert re.sub("[0-9]", "9", new)[:8] == re.sub("[0-9]", "9", f"see {text}")[:8]
    assert pseudonymised("AT61 1904 3002 3457 3201 EUR", KEY)[0].endswith(" EUR")
    assert pseudonymised("1980-05-06T00:00", KEY)[0].endswith("T00:00")
    national, abroad = (pseudonymised(t, KEY)[0] for t in ("06 12 34 56 78", "+33 6 12 34 56 78"))
    assert national[1:] == abroad[4:]
