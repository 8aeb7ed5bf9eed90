"""Golden cases for tokenizing and parsing, including malformed lines."""

import datetime as dt

from pyspark.sql import functions as F

from clickstrand.functions.text import first_token, line_tokens
from clickstrand.operators import parse as P
from clickstrand.operators.text import first_token_count_running, tokenize, word_count_running


def lines_df(spark, values):
    return spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "seq bigint, file string, value string")


def test_tokens_and_first_tokens(spark):
    values = ["a b ", " a  b", "", "  ", "a\tb", "café café x\r"]
    rows = lines_df(spark, values).select(line_tokens(F.col("value")).alias("t"),
                                          first_token(F.col("value")).alias("f")).collect()
    assert [r.t for r in rows] == [["a", "b"], ["", "a", "", "b"], [""], [], ["a\tb"],
                                   ["café", "café", "x\r"]]
    assert [r.f for r in rows] == ["a", "", "", "", "a\tb", "café"]


def test_running_word_and_first_token_counts(spark):
    # three lines of two words; running counts 1, 2, 1, 1, 1, 2 in file order
    lines = lines_df(spark, ["hello world", "hello stream", "spark world"])
    got = [r.n for r in word_count_running(tokenize(lines), width=2).orderBy("seq", "pos").collect()]
    assert got == [1, 1, 2, 1, 1, 2]
    firsts = first_token_count_running(lines, width=1).orderBy("seq").collect()
    assert [(r.token, r.n) for r in firsts] == [("hello", 1), ("hello", 2), ("spark", 1)]


def test_behavior_csv_parsing_and_reasons(spark):
    values = ["u1,a,c1,pv,1000", "u1,a,c1,pv,1000,extra", "", "u1,a,c1,pv", "u1,a,c1,pv,12x",
              "u1,a,c1,pv,1000\r", " u1,a,c1, pv,-5", "u1,a,c1,pv,99999999999999999999", ",,,,7",
              "u1,a,c1,pv,9223372036854775807"]
    out = P.parse_behavior_csv(lines_df(spark, values)).orderBy("seq").collect()
    assert [r.reason for r in out] == [None, None, "blank", "short", "bad_ts", "bad_ts", None, "bad_ts", None,
                                       "bad_ts"]
    assert out[0].ts == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert out[6].user_id == " u1" and out[6].behavior == " pv"
    assert out[8].user_id == "" and out[8].item_id == ""


def test_behavior_json_parsing(spark):
    # made-up feed records, including deliberately broken ones
    values = [
        '{"userId":"u1","itemId":"p1","categoryId":"c1","type":"pv","timestamp":600000}',
        '{"userId":"u2","itemId":"p1","categoryId":"c1","type":"pv","timestamp":"660000","counts":5}',
        '{"userId":"u1","itemId":"p1","categoryId":"c1","type":"buy","timestamp":660000}',
        '{"timestamp":1,"type":"PV","itemId":7,"userId":12,"ctx":{"a":[1,2]},"counts":null}',
        '{"userId":"u1","itemId":"p1","type":"pv","timestamp":600000} x',
        '{"userId":"u1","itemId":"p1","type":"pv","timestamp":60',
        '   ',
        '{"userId":"u1","itemId":null,"type":"pv","timestamp":1}',
        '{"userId":"u1","itemId":"p1","type":"pv","timestamp":"1.5"}',
        '{"userId":"u1","itemId":"p1","type":"pv","timestamp":1.5}',
        '[1,2]',
        '{"itemId":"p1","type":"pv","timestamp":5,"counts":2.5}',
    ]
    out = P.parse_behavior_json(lines_df(spark, values)).orderBy("seq").collect()
    assert [r.reason for r in out] == [None, None, None, None, "not_json", "not_json", "blank", "missing",
                                       "missing", "missing", "not_json", None]
    assert [r.counts for r in out[:4]] == [1, 5, 1, 1]
    assert out[3].item_id == "7" and out[3].user_id == "12" and out[3].behavior == "PV"
    assert out[11].user_id is None and out[11].counts == 1


def test_activity_and_product_view_parsing(spark):
    acts = P.parse_activity(lines_df(spark, ["u1,A1,2024-03-04 00:00:00,1 ,省\r", "u1,A1,x", "", ",,,,"]))
    out = acts.orderBy("seq").collect()
    assert [r.reason for r in out] == [None, "short", "blank", None]
    assert out[0].event_type == "1 " and out[0].province == "省\r"
    views = P.parse_product_view(lines_df(spark, ["product1,user14,1,1586855115084", "   ",
                                                  "product1, user2 , 3 , 5", "product1 user1 1 5",
                                                  "product2,user1,x,5", ""]))
    got = views.orderBy("seq").collect()
    assert [r.seq for r in got] == [0, 2, 3, 4]
    assert [r.reason for r in got] == [None, None, "short", "bad_number"]
    assert got[1].user_id == "user2" and got[1].operation == 3


def test_landing_replaces_an_earlier_quarantine(spark, tmp_path):
    from clickstrand.plans.landing import land_parsed

    path = str(tmp_path / "landed")
    _, rejects = land_parsed(P.parse_activity(lines_df(spark, ["a,b,c,d,e", "short"])), path, P.ACTIVITY_COLUMNS)
    assert rejects.count() == 1
    rows, rejects = land_parsed(P.parse_activity(lines_df(spark, ["a,b,c,d,e"])), path, P.ACTIVITY_COLUMNS)
    assert rows.count() == 1 and rejects.count() == 0


def test_product_views_with_another_separator(spark):
    for sep in ("|", ".", "||"):
        view = P.parse_product_view(lines_df(spark, [sep.join(["product1", "user14", "1", "1586855115084"])]), sep).first()
        assert (view.product_id, view.user_id, view.operation, view.reason) == ("product1", "user14", 1, None)
