"""Surrogates for invented personal data: nothing in these texts belongs to a real person or account."""

import re

from pyspark.sql import functions as F

from tertulia.llm.surrogates import ANY, FEMALE_TITLES, MALE_TITLES, PATTERNS, documents_with_surrogates, replace_personal_data

EMAIL = r"[\w.]+@[\w.-]+\w"


def luhn(digits):
    d = [int(c) for c in digits][::-1]
    return (sum(d[::2]) + sum(sum(divmod(2 * c, 10)) for c in d[1::2])) % 10 == 0


def test_small_cases(spark):
    texts = {
        1: "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, not bob.1@mail.example.com.",
        2: "Call +1 (487) 555-7209 or +1-487-555-7209 today, +49 30 5550 123 later",
        3: "card 4111 1111 1111 1111, 4111111111111111; order 4111111111111112",
        4: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" at 10.20.30.40, version 1.2.3',
        5: "Mrs. Jane Smith met Mr Smith and Frau Müller. г-жа Анна Попова тоже.",
        6: None, 7: "", 8: "No data here: 12 apples, 3.14", 9: "x@y.example", 10: "x@y.example",
    }
    docs = spark.createDataFrame([(*t, "a", 7) for t in texts.items()], "doc_id long, text string, kind string, row int")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    got = {key: r.text for key, r in rows.items()}
    assert {key for key, r in rows.items() if r.n_replaced == 0} == {6, 7, 8}
    assert all(got[key] == texts[key] for key in (6, 7, 8)) and all((r.kind, r.row) == ("a", 7) for r in rows.values())
    a, b, c = re.findall(EMAIL, got[1])
    assert a == b != c and "lee" not in got[1].lower() and c.endswith(".com")
    one, two = re.fullmatch(
        r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1-\d{3}-\d{3}-\d{4}) today, \+4\d \d\d \d{4} \d{3} later", got[2]
    ).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) != "14875557209"
    spaced, plain = re.match(r"card (\d{4} \d{4} \d{4} \d{4}), (\d{16}); order 4111111111111112", got[3]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and luhn(plain)
    assert re.fullmatch(r'token = "[0-9a-f]{40}" at \d+\.\d+\.\d+\.\d+, version 1\.2\.3', got[4]) and "04db" not in got[4] and "10.20.30.40" not in got[4]
    jane, smith, other, russian = re.match(r"Mrs\. (\w+) (\w+) met Mr \2 and Frau (\w+)\. г-жа ([А-я]+ [А-я]+) тоже\.", got[5]).groups()
    assert smith not in ("Smith", other) and jane != "Jane" and russian != "Анна Попова"
    assert got[9] == got[10] != texts[9]
    assert {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()} == got
    assert {r.doc_id: r.text for r in replace_personal_data(docs, "other").collect()} != got
    assert not replace_personal_data(docs.limit(0), "k").collect()


def changed(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(replace_personal_data(docs, "k").collect())]


def test_credentials_in_capitals_or_without_quotes(spark):
    # These credentials are made up for the test.
    same = ["key: understanding this", "key = itemgetter2long(1)"]
    capitals, plain, short, *rest = changed(spark, 'TOKEN = "9233A8EC00112233AABB"', "password: made2up3secret.", "Password=madeup7", *same)
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{20}"', capitals) and "9233A8EC" not in capitals
    assert re.fullmatch(r"password: \w{14}\.", plain) and "made2up3" not in plain
    assert re.fullmatch(r"Password=\w{7}", short) and "madeup7" not in short
    assert rest == same


def test_phone_beside_an_address(spark):
    (text,) = changed(spark, "+1 (826) 555-4081 190.137.223.204 or +1 (826) 555-4081")
    first, address, second = re.fullmatch(r"(\+1 [\d() -]{14}) (\d+\.\d+\.\d+\.\d+) or (.*)", text).groups()
    assert first == second != "+1 (826) 555-4081" and address != "190.137.223.204"


def test_forms_of_international_numbers(spark):
    numbers = ["+14155550123", "+1 4155550123", "+1 (415) 555-0123", "+49 170 1234567", "+33 6 12 34 56 78", "+44 (0)20 7946 0958"]
    new = changed(spark, *(f"Call {n}, please" for n in numbers))
    assert all(re.sub(r"\d", "0", b) == re.sub(r"\d", "0", f"Call {a}, please") and a not in b for a, b in zip(numbers, new))
    assert len({re.sub(r"\D", "", text) for text in new[:3]}) == 1


def test_later_mentions_of_a_name(spark):
    text, other = changed(spark, "Mr John Smith came. Smith left. John's hat, Smithson. Mrs Smith's dog", "A smith, Smith")
    given, family = re.match(r"Mr (\w+) (\w+) came", text).groups()
    assert text == f"Mr {given} {family} came. {family} left. {given}'s hat, Smithson. Mrs {family}'s dog"
    assert family != "Smith" and other == "A smith, Smith"


def test_first_look_at_a_character_misses_nothing(spark):
    # Every pattern, credential word and title, at the start of a text, after a letter and after a space; all made up for the test.
    values = ["x.y@z.example", "+49 30 5550 123", "(487) 555-7209", "487 555-7209", "10.20.30.40", "4111 1111 1111 1111", "4111111111111111"]
    values += [f"{word}: made2up3secret" for key in ("token", "key", "secret", "password") for word in (key, key.title(), key.upper())]
    values += [f"{title} Anna Попова" for title in MALE_TITLES + FEMALE_TITLES]
    rows = spark.createDataFrame([(f"{before}{value} {value}",) for value in values for before in ("", "a", "a ")], "text string")
    plain = "|".join(PATTERNS[kind] for kind in ("email", "secret", "phone", "address", "card", "name"))
    found = rows.select(*(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in (ANY, plain))).collect()
    assert all(a == b and a for a, b in found)


def test_only_texts_with_an_at_sign_are_searched_for_addresses(spark):
    docs = spark.createDataFrame([(1, "x@y.example"), (2, "@ nobody"), (3, None), (3, None)], "doc_id long, text string")
    new = replace_personal_data(docs, "k")
    assert "Contains(text" in new._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.doc_id, r.n_replaced) for r in new.collect()) == [(1, 1), (2, 0), (3, 0), (3, 0)]


def test_many_values_in_one_text(spark):
    # Invented addresses; the text begins and ends with one.
    (text,) = changed(spark, ", ".join(f"user{i % 7}@host.example" for i in range(50)))
    new = text.split(", ")
    assert len(new) == 50 and len(set(new)) == 7 and all(new[i] == new[i % 7] for i in range(50)) and "user0@" not in text


def test_many_values_stay_distinct(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('Mr Family', translate(cast(id AS string), '0123456789', 'abcdefghij'), ' 10.0.', id div 250, '.', id % 250) AS text")
    texts = [r.text for r in replace_personal_data(docs, "k").collect()]
    assert len({t.split(" ")[1] for t in texts}) == len({t.split(" ")[2] for t in texts}) == 3000


def test_whole_table(spark, odd):
    before = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    after = documents_with_surrogates(spark, odd).collect()
    assert len(after) == len(before) and any(r.n_replaced for r in after)
    private = [EMAIL, r"\+1 \(\d{3}\) \d{3}-\d{4}", r"\b\d+\.\d+\.\d+\.\d+\b", r"(?<=token = \")\w+"]
    pairs = set()
    for r in after:
        old = before[r.doc_id]
        assert (r.lang, r.source, r.n_chars) == (old.lang, old.source, old.n_chars)
        if not r.n_replaced:
            assert r.text == old.text
            continue
        for pattern in private:
            was, now = re.findall(pattern, old.text), re.findall(pattern, r.text)
            assert len(was) == len(now) and not set(was) & set(now)
            pairs.update(zip(was, now))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
