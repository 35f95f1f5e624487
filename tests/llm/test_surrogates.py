"""Surrogates for made-up persons and numbers: format, coreference and distinctness."""

import re

from clickcredit.llm import surrogates

# All invented for the test.
TEXTS = {
    1: "Mrs. Jane Doe wrote to ann.lee@mail.example, then +49 30 1234567. Mrs. Jane Doe agreed.",
    2: "Ask ann.lee@mail.example or bob@mail.example; card 4111 1111 1111 1111, host 10.1.2.3.",
    3: "Г-жа Иванова, Herr Müller: 212-555-0199 and 123-45-6789, key " + "0a" * 20,
    4: "Version 1.2.3 of 2024 has 12 parts. Nothing to hide",
    5: None,
    6: "",
}


def test_replaced_by_kind(documents):
    rows = {row["doc_id"]: row["text"] for row in surrogates.replace_personal_data(documents(TEXTS), "secret").collect()}
    assert {key: rows[key] for key in (4, 5, 6)} == {key: TEXTS[key] for key in (4, 5, 6)}
    for secret in ("Jane", "ann.lee", "bob@", "1234567", "4111", "10.1.2.3", "Иванова", "Müller", "0199", "6789", "0a0a"):
        assert not any(secret in (text or "") for text in rows.values())
    assert re.fullmatch(r"(Mrs\. [A-Z][a-z]+ [A-Z][a-z]+) wrote to (\S+@\S+), then \+49 \d\d \d{7}\. \1 agreed\.", rows[1])
    first, second = re.findall(r"[\w.]+@[\w.]+\w", rows[2])
    assert first in rows[1] and first != second
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, host 10\.\d+\.\d+\.\d+\.", rows[2])
    assert re.fullmatch(r"Г-жа [А-Яа-я]+, Herr \w+: \d{3}-\d{3}-\d{4} and \d{3}-\d{2}-\d{4}, key [0-9a-f]{40}", rows[3])


def test_no_two_entities_share_a_surrogate(spark):
    addresses = spark.range(20_000).selectExpr("concat('11.', id div 250 % 250, '.', id % 250, '.', id div 10000) as entity")
    made = surrogates.map_entities(addresses.distinct(), "secret")
    assert made.select("surrogate").distinct().count() == made.count() == addresses.distinct().count()


def test_rows_and_columns_stay(clashing, documents):
    frame = clashing(TEXTS).union(clashing({2: TEXTS[2]}))
    found = surrogates.replace_personal_data(frame, "secret")
    assert found.columns == frame.columns and found.count() == 7
    assert surrogates.replace_personal_data(documents({}), "secret").count() == 0


def test_all_mentions_of_a_person_agree(documents):
    # Invented persons.
    text = "Mrs. Jane Doe met Mrs. Doe. Then Jane Doe and John Smith left; Doe called Herr Xaver Doe-Smith."
    name, other = r"([A-Z][a-z]+)", r"([A-Z][a-z]+)"
    pattern = rf"Mrs\. {name} {name} met Mrs\. \2\. Then \1 \2 and {other} {other} left; \2 called Herr {name} \2-\4\."
    found = surrogates.replace_personal_data(documents({1: text, 2: "Doe and Jane, unknown here"}), "secret").collect()
    texts = {row["doc_id"]: row["text"] for row in found}
    match = re.fullmatch(pattern, texts[1])
    assert match and len(set(match.groups())) == 5 and not {"Jane", "Doe", "John", "Smith", "Xaver"} & set(match.groups())
    assert match[1] in surrogates.FEMALE and match[3] in surrogates.MALE
    assert texts[2] == "Doe and Jane, unknown here"


def test_short_numbers_are_permuted(spark):
    numbers = spark.range(10_000).selectExpr("concat('+1 ', lpad(id, 4, '0')) as entity")
    made = {row["entity"]: row["surrogate"] for row in surrogates.map_entities(numbers, "secret").collect()}
    assert set(made) == set(made.values()) and all(number != other for number, other in made.items())


def test_writing_of_a_number_does_not_matter(documents):
    text = "+49 30 1234567, +49-30-1234567 or +49301234567; Ann.Lee@mail.example, ann.lee@mail.example"
    row = surrogates.replace_personal_data(documents({1: text}), "secret").first()
    numbers, mails = row["text"].split(";")
    assert len({re.sub(r"\D", "", number) for number in re.split(", | or ", numbers)}) == 1
    assert len(set(mails.strip().split(", "))) == 1 and "1234567" not in numbers


def test_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_STEM", 1)
    words = spark.range(500).selectExpr("concat('Name', id) as entity", "'family' as kind")
    made = surrogates.map_entities(words, "secret")
    assert made.select("surrogate").distinct().count() == 500


def test_long_text(documents):
    text = "call +1 (212) 555-0199 now " * 20_000
    found = surrogates.replace_personal_data(documents({1: text}), "secret").first()["text"]
    assert len(found) == len(text) and "555-0199" not in found
