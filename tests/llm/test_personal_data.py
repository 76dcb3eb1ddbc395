import random
import re

from quarry.llm import personal_data as pd

# Made-up personal data and look-alikes.
PIECES = [
    "ann@mail.example", "b.c+d@x-y.example.org", "@", "a@b", "a@b.c_d@e.f", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "001.2.3.4",
    "4111 1111 1111 1111", "4111111111111112", "4111-1111-1111-1111-", "+49 (30) 1234-567", "+1", "+12345678", "+1 (2) ", "12", " ", " ", "-",
    ".", "word", "é", "😀", "\n", "tel: ", "123456789012345678901234",
]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return digits + next(c for c in "0123456789" if luhn(digits + c))


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m)]


def test_validated_spans_equal_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", "a" * 3_000 + "@", "1" * 3_000, "1.1.1.1 " * 500] + ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in pd.find_personal_data(docs).collect():
        assert [tuple(s) for s in r.validated] == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]
        assert set(r.validated) <= set(r.spans) and r.spans == sorted(r.spans)


def test_a_card_number_with_a_typing_error_is_added_but_a_date_is_not(spark):
    rng = random.Random(5)

    def spaced_card():
        digits = card(rng)
        return " ".join(digits[i : i + 4] for i in range(0, 16, 4))

    texts = [f"my card: {spaced_card()} thanks {i}" for i in range(300)] + [f"on 2024-05-{10 + i % 20} at 10-20-30" for i in range(300)]
    texts += ["my card: 4111 1111 1111 1112 thanks", "on 2024-05-09 at 11-22-33"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[600].spans] == [(pd.CARD, 9, 28)] and not found[600].validated
    assert not found[601].spans and not found[300].spans


def test_numbers_are_not_added_where_a_third_of_their_like_are_no_cards(spark):
    # Made-up card numbers; every third has a wrong last digit.
    rng = random.Random(7)
    cards = [card(rng) for _ in range(300)]
    numbers = [c[:-1] + str((int(c[-1]) + 1) % 10) if i % 3 == 0 else c for i, c in enumerate(cards)]
    docs = spark.createDataFrame([(i, f"no {n} on {i}, 2024-05-10") for i, n in enumerate(numbers)], "doc_id long, text string")
    for r in pd.find_personal_data(docs).collect():
        assert [tuple(s) for s in r.spans] == ([] if r.doc_id % 3 == 0 else [(pd.CARD, 3, 19)])


def test_numbers_next_to_each_other_are_found_one_by_one(spark):
    # Made-up card and phone numbers; every third card number has a wrong last digit.
    rng = random.Random(9)
    cards = [card(rng) for _ in range(300)]
    numbers = [c[:-1] + str((int(c[-1]) + 1) % 10) if i % 3 == 0 else c for i, c in enumerate(cards)]
    texts = [f"no {n} or +1 (826) 555-{1000 + i}, 2024-05-10" for i, n in enumerate(numbers)]
    texts += [f"no {cards[1]} {cards[2]} or", "no +1 (826) 555-4081 190.137.223.204 or", f"no 12 {cards[1]} or", f"no {cards[1]} {numbers[0]} or"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find_personal_data(docs).collect()}
    assert found[300] == [(pd.CARD, 3, 19), (pd.CARD, 20, 36)]
    assert found[301] == [(pd.IP, 21, 36), (pd.PHONE, 3, 20)]
    assert found[302] == [(pd.CARD, 6, 22)] and found[303] == [(pd.CARD, 3, 19)]
    assert found[0] == [(pd.PHONE, 23, 40)] and found[1] == [(pd.CARD, 3, 19), (pd.PHONE, 23, 40)]


def test_no_documents(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
