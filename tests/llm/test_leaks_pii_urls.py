import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tagweave.llm.decontaminate import find_leaks
from tagweave.llm.pii import derive_again, replace_personal_data, surrogate
from tagweave.llm.urls import host_of, judge_captures


def test_leaks_are_found_in_place_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [prose(n) for n in (15, 30, 30, 60, 4)]
    changed = items[3][:]
    changed[0] = "other"
    around = [prose(40) for _ in range(4)]
    docs = [(1, around[0] + items[0] + around[1]), (2, [w.upper() for w in items[1]]), (3, around[2] + changed),
            (4, prose(3000)), (5, items[2][:15] + prose(20)), (6, items[4]), (7, []), (1, around[0] + items[0] + around[1])]
    table = spark.createDataFrame([(i, " ".join(t), "x") for i, t in docs] + [(8, None, "x"), (None, "a", "x")],
                                  "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(items)] + [(9, None), (0, "\n".join(items[0]))],
                                      "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.start): round(r.similarity, 3) for r in find_leaks(table.drop("item_id"), benchmark).collect()}
    assert got == {(1, 0, 40): 1.0, (2, 1, 0): 1.0, (3, 3, 40): round(55 / 57, 3)}
    assert find_leaks(table.limit(0), benchmark).count() == 0
    assert find_leaks(table, benchmark.limit(0)).count() == 0


def test_leaks_equal_a_comparison_of_all_windows_with_all_items(spark):
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    phrase = prose(6)
    # Many items of one size that share a phrase.
    items = [prose(12) + phrase + prose(12) for _ in range(60)] + [prose(rng.randrange(5, 50)) for _ in range(40)]

    def changed(words, n):
        words = words[:]
        for _ in range(n):
            words[rng.randrange(len(words))] = "new"
        return words

    docs = [prose(rng.randrange(30)) + changed(rng.choice(items), rng.randrange(3)) + prose(rng.randrange(30)) for _ in range(150)]
    runs = lambda words: Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    expected = set()
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            for start in range(max(1, len(doc) - 4)):
                a, b = runs(doc[start:start + len(item)]), runs(item)
                if (a & b).total() >= 0.8 * (a | b).total():
                    expected.add((i, j, start))
    found = find_leaks(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id int, text string"),
                       spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")).collect()
    passages = {(r.doc_id, r.item_id) for r in found}
    # A passage is found where its runs coincide with the item's, not also at the places beside it.
    assert {(r.doc_id, r.item_id, r.start) for r in found} <= expected
    wanted = {(i, j) for i, j, _ in expected}
    assert len(wanted) > 40 and len(passages & wanted) >= 0.99 * len(wanted)


# The addresses, numbers and names below are made up for these tests.
PRIVATE = ["ann.lee@mail.example.com", "+1 (555) 010-7788", "192.168.7.21", "4111111111111111",
           "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "Mrs Smith", "Herr Maier", "Госпожа Иванова"]


def test_surrogates_keep_kind_coreference_and_everything_else(spark):
    texts = [f"see {x}, or {x}. 12 of 1999; v1.2.3" for x in PRIVATE] + [None, "", "plain text", " ".join(PRIVATE), PRIVATE[0].upper()]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(1, "again " + PRIVATE[0], "k")],
                                 "doc_id bigint, text string, entity string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id", F.col("text").startswith("again")).collect()]
    assert len(got) == len(texts) + 1
    assert replace_personal_data(docs, "secret").columns == docs.columns
    again = got.pop(2)
    given = [re.match(r"see (.*), or (.*)\. 12 of 1999; v1\.2\.3$", t).groups() for t in got[:len(PRIVATE)]]
    assert all(a == b for a, b in given)
    new = [a for a, _ in given]
    assert got[len(PRIVATE):] == [None, "", "plain text", " ".join(new), new[0].upper().replace(".COM", ".COM")]
    assert again == "again " + new[0]
    assert not set(new) & set(PRIVATE) and len(set(new)) == len(new)
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com", new[0])
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[1])
    assert re.fullmatch(r"10(\.\d{1,3}){3}", new[2]) and re.fullmatch(r"\d{16}", new[3])
    assert re.fullmatch(r"[0-9a-f]{40}", new[4]) and re.fullmatch(r"Mrs [A-Z][a-z]+a", new[5])
    assert re.fullmatch(r"Herr [A-Z][a-z]+n", new[6]) and re.fullmatch(r"Госпожа [А-Я][а-я]+а", new[7])
    assert replace_personal_data(docs.limit(0), "secret").count() == 0


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    # Made-up numbers; a card number's last digit follows from the others.
    def right(number):
        digits = [int(c) for c in number if c.isdigit()][::-1]
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    rng = random.Random(8)
    numbers = ["".join(rng.choice("123456789") for _ in range(n)) for n in (13, 14, 15, 16, 19) for _ in range(60)]
    numbers += [" ".join(x[i:i + 4] for i in range(0, 16, 4)) for x in numbers if len(x) == 16]
    # Rows without ids keep their surrogates apart as well.
    docs = spark.createDataFrame([(None, f"pay {x} now {i}") for i, x in enumerate(numbers)], "doc_id bigint, text string")
    given = {}
    for row in replace_personal_data(docs, "secret").collect():
        new, i = re.fullmatch(r"pay ([\d ]+) now (\d+)", row.text).groups()
        old = numbers[int(i)]
        assert right(new) if right(old) else new == old
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        if right(old):
            assert given.setdefault(old.replace(" ", ""), new.replace(" ", "")) == new.replace(" ", "")
    assert len(given) > 20 and len(set(given.values())) == len(given) and not set(given) & set(given.values())


def test_phone_numbers_as_long_as_card_numbers_are_replaced(spark):
    # Made-up numbers, most of which have a wrong check digit for a card.
    numbers = [f"{n}{i:04d}" for i in range(20) for n in ("491512345", "5499403869", "54994038693")]
    texts = [f"call 00{n} or +{n}." for n in numbers]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    pairs = [re.fullmatch(r"call 00(\d+) or \+(\d+)\.", text).groups() for text in got]
    assert all(a == b and len(a) == len(n) for (a, b), n in zip(pairs, numbers))
    assert len({a for a, _ in pairs}) == len(numbers) and not {a for a, _ in pairs} & set(numbers)


def test_names_are_replaced_whole(spark):
    # Made-up people. What is to stay in clear stands around the braces.
    texts = ["Mr {John} {Smith} left", "Mrs {Smith}-{Jones}, too", "Mr. {McDonald}'s farm", "Mr {O'Brien} and Sir {O’Brien}", "Herr Dr. {Maier} kam",
             "Señora de la {Cruz} y", "Mr {SMITH} (Mr {J}. {R}. {Smith}).", "Monsieur {Jean}-{luc} {d'Arc}", "Mr and Mrs {Smith}. The end",
             "Madame {Élodie} {D'Angelo} Mr {Smith}", "Госпожа {Анна} {Иванова} здесь", "Dear Sir, The Miss of it",
             "Herr der Ringe", "weil Herr {Maier} das Haus sah", "Herr von der {Heide}", "Sr. al-{Rashid}"]
    docs = spark.createDataFrame([(i, re.sub("[{}]", "", t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    given = {}
    for text, new in zip(texts, got):
        parts = re.split(r"\{(.*?)\}", re.sub(r"\{(\w)\}\.", r"{\1}", text))
        found = re.fullmatch(r"(\w+)".join(map(re.escape, parts[::2])), new)
        assert found, (text, new)
        for old, word in zip(parts[1::2], found.groups()):
            assert word.lower() != old.lower() and word.isupper() == (old == "SMITH")
            stem = re.sub("[aа]$", "", word.lower())
            assert given.setdefault(old.lower().replace("’", "'"), stem) == stem
    assert len(set(given.values())) == len(given)


def test_national_phone_numbers_and_named_secrets_are_replaced(spark):
    # Made-up numbers and secrets.
    private = ["(555) 010-7788", "555-010-7788", "555.010.7788", "1-555-010-7788", "0044 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958",
               "030/1234567", "(030) 1234567", "01 23 45 67 89", "token = q7Zp+Lk3/9vXw2RtYb8=", "API_KEY: 'sk-Ab12cd34Ef56'",
               "password is Tr0ub4dor-and-3xyz", "Bearer eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIx", "secret=hunter2hunter2"]
    plain = ["12 of 1999, 3.14159 and 1,234,567.89", "2024-01-15 10:20:30, 15.01.2024, 1990-1995", "ISBN 978-3-16-148410-0 or 0306406152",
             "100 000 000 people, 555 010 77", "the key features of tokens", "key = value; token: identifier", "v1.2.3 a1b2c3d4e5f6g7h8i9",
             "password is required for administrators", "order 5550107788, 08/2024-09/2025"]
    docs = spark.createDataFrame([(i, f"call {t}, now.") for i, t in enumerate(private + plain)], "doc_id bigint, text string")
    got = [r.text[5:-6] for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert got[len(private):] == plain
    for old, new in zip(private, got):
        start = re.match(r"(?:[A-Za-z_]+(?: is)?[ =:']+)?", old)[0]
        assert new.startswith(start) and re.sub(r"\w", "x", new) == re.sub(r"\w", "x", old)
        old, new = old[len(start):], new[len(start):]
        assert not set(re.findall(r"\w{4,}", old)) & set(re.findall(r"\w{4,}", new)), (old, new)
        assert old != new


def test_spelling_does_not_change_who_is_meant(spark):
    # Made-up numbers and names.
    same = [("+1 (555) 010-7788", "+1-555-010-7788"), ("(555) 010-7799", "555.010.7799"), ("0044 20 7946 0958", "+44 (0)20 7946 0958"),
            ("4111 1111 1111 1111", "4111111111111111"), ("Mr Smith", "Mr. Smith"), ("Herr O’Brien", "Mr O'Brien")]
    docs = spark.createDataFrame([(i, "; ".join(pair)) for i, pair in enumerate(same)], "doc_id bigint, text string")
    got = [r.text.split("; ") for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    plain = lambda x: re.sub(r"^00|\(0\)|^(Mr|Herr)\b|\W", "", x)
    assert all(plain(a) == plain(b) for a, b in got) and len({plain(a) for a, _ in got}) == len(same)
    shape = lambda x: re.sub(r"\d", "9", x)
    assert [list(map(shape, pair)) for pair in got[:4]] == [list(map(shape, pair)) for pair in same[:4]]


def test_clashing_surrogates_are_derived_again(spark):
    # 300 names with one digit each share ten possible surrogates at first unless letters differ too.
    rows = [(f"{i:03d}@a{i % 10}.com",) for i in range(900)]
    entities = spark.createDataFrame(rows, "entity string")
    again = derive_again(entities, "k")
    assert again.count() > 0
    final = entities.join(again, "entity", "left").select(
        surrogate(F.col("entity"), F.coalesce("attempt", F.lit(0)), "k").alias("given"), "entity")
    given = [r.given for r in final.collect()]
    assert len(set(given)) == 900 and not set(given) & {r[0] for r in rows}


def test_short_entities_get_longer_surrogates_when_all_short_ones_are_taken(spark):
    # Made-up addresses and secrets: every address of one letter and digit, and secrets that are mostly signs.
    mails = [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz0123456789" for b in "abcdefghijklmnopqrstuvwxyz0123456789"] + ["_@-.com"]
    tokens = [f"{a}{i}$$$$$$" for a in "abcdefgh" for i in range(10)]
    texts = [f"mail {m} now" for m in mails] + [f"token={t} now" for t in tokens]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [re.fullmatch(r"(?:mail |token=)(\S+) now", r.text)[1] for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert len(set(got)) == len(texts) and not set(got) & {*mails, *tokens}
    assert all(re.fullmatch(r"\S+@\S+\.com", new) for new in got[:len(mails)])


def test_masked_secrets_stay(spark):
    # Made-up settings with a masked secret.
    text = '{"key":"********","b1":2}'
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert replace_personal_data(docs, "secret").first().text == text


def test_the_plan_derives_each_digest_once(spark):
    # The driver copies the plan many times, so what all characters of a surrogate share must not be repeated in it.
    entities = spark.createDataFrame([("ann@example.org", 0)], "entity string, attempt int")
    given = entities.select(surrogate(F.col("entity"), F.col("attempt"), "k").alias("given"))
    plan = given._jdf.queryExecution().analyzed().toString()
    assert 1 <= plan.count("sha2(") <= 3  # of a word alone, of a name's words and of all else


def test_addresses_leave_the_private_network_when_it_is_full(spark):
    octets = F.split(surrogate(F.lit("192.168.7.21"), F.col("id").cast("int"), "k"), r"\.").cast("array<int>")
    first = [r[0] for r in spark.range(400).select(octets.alias("x")).orderBy("id").select(F.col("x")[0]).collect()]
    assert first[:3] == [10, 10, 10] and len(set(first)) > 150 and max(first) < 256


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [("ads", "Bad.example", "add", day(5)), ("ads", "bad.example", "add", day(6)), ("ads", "bad.example", "remove", day(10)),
         ("ads", "bad.example", "add", day(20)), ("spam", "www.bad.example", "add", day(1)), ("spam", None, "add", day(1)),
         ("ads", "x.example", "remove", day(2)), ("ads", "y.example", "add", day(3)), ("ads", "y.example", "remove", day(3))],
        "list string, domain string, action string, at timestamp")
    rows = [(1, "http://bad.example/a", day(4)), (2, "http://BAD.example:80?q", day(5)), (3, "https://u:p@m.bad.example/", day(9)),
            (4, "http://bad.example", day(10)), (5, "http://www.bad.example/x", day(21)), (6, "http://notbad.example/", day(7)),
            (7, None, day(7)), (8, "http://bad.example/", None), (9, "http://y.example/", day(3)), (9, "http://y.example/", day(3))]
    captures = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, fetched_at timestamp, list string")
    got = {r.page_id: r.lists for r in judge_captures(captures, entries).collect()}
    assert got == {1: [], 2: ["ads"], 3: ["ads"], 4: [], 5: ["ads", "spam"], 6: [], 7: [], 8: [], 9: []}
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert not any(r.blocked for r in judge_captures(captures, entries.limit(0)).collect())
    assert captures.select(host_of(F.col("url"))).first()[0] == "bad.example"
    hosts = {"http://[::1]/": "[::1]", "http://u@[2001:DB8::1.2]:80?q": "[2001:db8::1.2]", "http://a.example.:1": "a.example", "mailto:x": ""}
    urls = spark.createDataFrame([(url,) for url in hosts], "url string").select("url", host_of(F.col("url")).alias("host"))
    assert {r.url: r.host for r in urls.collect()} == hosts
