"""Parameter lookup by key over hand-built parameter lists."""

from pyspark.sql import types as T

from martlet.functions.columns import event_param, has_event_param
from martlet.schemas import EVENT_SCHEMA

PARAMS = T.StructType([EVENT_SCHEMA["event_params"]])


def _value(s=None, i=None, f=None, d=None):
    return (s, i, f, d)


def test_first_matching_key_wins_and_absent_is_null(spark):
    rows = [
        # repeated key: the first entry counts
        ([("ga_session_id", _value(i=7)), ("ga_session_id", _value(i=9))],),
        # a NULL key before the match is skipped
        ([(None, _value(i=1)), ("page_title", _value(s="home")), ("ga_session_id", _value(i=3))],),
        # key held only as text: the integer field is NULL
        ([("ga_session_id", _value(s="42"))],),
        # key absent
        ([("page_title", _value(s="x"))],),
        # empty list
        ([],),
        # key present with a NULL value struct
        ([("ga_session_id", None)],),
    ]
    df = spark.createDataFrame(rows, PARAMS)
    got = df.select(
        event_param("event_params", "ga_session_id", "int_value").alias("i"),
        event_param("event_params", "ga_session_id", "string_value").alias("s"),
        has_event_param("event_params", "ga_session_id").alias("present"),
    ).collect()
    assert [(r["i"], r["s"]) for r in got] == [(7, None), (3, None), (None, "42"), (None, None), (None, None), (None, None)]
    assert [r["present"] for r in got] == [True, True, True, False, False, True]
