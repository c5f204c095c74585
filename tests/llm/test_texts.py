from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.language import identify, learn_profiles
from ledgerlens.llm.pseudonyms import Pseudonymiser, pseudonymise
from ledgerlens.llm.url_filter import best_split, judge_urls
from ledgerlens.session import read_table


def test_language_of_held_out_texts(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    profiles = learn_profiles(docs.filter("doc_id % 3 > 0"))
    rows = identify(docs.filter("doc_id % 3 = 0"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("12 !", "en"), ("", "en"), (None, "en"), ("the cat", None), ("the dog", "en")], "text string, lang string")
    assert [r.lang_pred for r in identify(docs, learn_profiles(docs)).collect()] == ["und", "und", "und", "en", "en"]
    assert identify(docs, {}).filter("lang_pred != 'und'").count() == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Personal data made up for the test.
    value = "card 4111 1111 1111 1111, a.b7@mail.test, 1999-02-28, 10.20.30.40, +1 (212) 555-0187, GB82WEST12345698765432"
    left = "order 4111111111111112, 2024-13-01, 999.1.1.1, v1.2"
    docs = spark.createDataFrame([(value,), ("x " + value,), (left,), (None,), ("",)], "text string")
    a, b, c, d, e = pseudonymise(docs, b"key").collect()
    assert a.n_replaced == b.n_replaced == 6 and b.text == "x " + a.text
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]+", "9", t)))
    assert shape(a.text) == shape(value)
    assert not set(re.findall(r"[\w.@]{6,}", a.text)) & set(re.findall(r"[\w.@]{6,}", value)) - {"4111"}
    assert (c.text, d.text, e.text) == (left, None, "")
    own = Pseudonymiser(b"key")
    assert sorted(own.permute(i, 500, "x") for i in range(500)) == list(range(500))


def test_phone_numbers_of_any_country_are_replaced():
    # Phone numbers and other personal data made up for the test.
    own = Pseudonymiser(b"key")
    phones = ["+1 (017) 555-7713", "(212) 155-0187", "+12125550187", "+44 20 7946 0018", "+49 (0)30 23125-012", "+33 1 99 00 12 34"]
    phones += ["+34 600 000 123", "+33199001234", "+43 1 2345678", "+353 20 910 1234", "(030) 23125012", "(0161) 496-0018"]
    for phone in phones:
        for after in ("", " 2024-01-15", " 10.20.30.40", " 4111 1111 1111 1111", ", room 12", "."):
            new, count = own.replace(f"call {phone}{after}")
            alone, one = own.replace(phone)
            assert one == 1 and alone != phone and re.sub("[0-9]", "9", alone) == re.sub("[0-9]", "9", phone)
            assert new.startswith(f"call {alone}") and count == 1 + (len(after) > 9), (phone, after)
    assert own.replace("+44 20 7946 0018")[0].startswith("+44 ")
    assert own.replace("212-555-0187")[0][-4:] == own.replace("+1 (212) 555-0187")[0][-4:]
    for other in ("017-555-7713", "3 + 4", "+5 %", "(2019) 123456", "(01) 12 34"):
        assert own.replace(other) == (other, 0)


def test_ibans_end_where_their_country_says():
    # Example account numbers, not real ones.
    own = Pseudonymiser(b"key")
    ibans = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "PL61 1090 1014 0000 0712 1981 2874"]
    ibans += ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    for iban in ibans:
        alone, count = own.replace(iban)
        assert count == 1 and alone != iban and alone[:2] == iban[:2]
        for after in (" EUR", " I", " 2024", " BIC ABCD", "."):
            assert own.replace(iban + after) == (alone + after, 1)


def test_urls_follow_the_longest_rule_then_the_words(spark):
    urls = {
        1: ("http://A.Example.org/es/5", "example.org", "block"),
        2: ("https://x.org/en/1", "org/", "allow"),
        3: ("http://casino.com/de/1", "com/de/", "block"),
        4: ("http://news.com/fr/1?x=/de/", "com/fr/", "allow"),
        5: ("http://casino.net/x", None, "block"),
        6: ("http://news.net", None, "allow"),
        7: (None, None, None),
        8: ("no scheme", None, None),
    }
    pages = spark.createDataFrame([(i, u, "<p>casino news</p>") for i, (u, _, _) in urls.items()], "page_id long, url string, html string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, (_, rule, verdict) in urls.items():
        assert (rows[i].rule or "").startswith(rule or "") and bool(rows[i].rule) == bool(rule)
        assert verdict in (None, rows[i].verdict)
    assert (rows[1].host, rows[1].path, rows[4].path, rows[8].host) == ("a.example.org", "/es/5", "/fr/1", "")
    assert judge_urls(pages.limit(0)).count() == 0


def test_names_split_into_known_words():
    assert best_split("onlinecasino", {"online": 50, "casino": 40, "on": 90, "line": 30}, 1000) == ["online", "casino"]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, corpus, small_dir):
    docs = corpus.drop("extra")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
        assert out.count() >= 60, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_pipeline_stages_leave_other_columns_alone(spark, corpus, small_dir):
    own = {name: F.col("doc_id") / 7 for name in ("score", "lang_pred", "n_words", "_hits", "passages", "passage_items", "n_replaced", "copy", "others", "a.b")}
    docs = corpus.withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
        wrong = " or ".join(f"`{c}` != doc_id / 7" for c in own)
        assert out.count() >= 60 and out.filter(wrong).count() == 0, name
