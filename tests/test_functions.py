import datetime as dt
import json

from pyspark.sql import functions as F

from helpdesk_lake.functions import coerce_integer, parse_clock_time, utc_offset_minutes
from helpdesk_lake.functions.labels import composite_key, decode_status
from helpdesk_lake.functions.literals import legacy_literal_repair, literal_list, parse_json_list
from helpdesk_lake.operators.supporters import supporter_rows


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integers(spark):
    values = ["12", "12.0", "1e2", " 8 ", "abc", "", "12.5", "3000000000", "99999999999999999999", None]
    assert _one(spark, values, coerce_integer) == [12, 12, 100, 8, None, None, None, 3000000000, None, None]


def test_integers_by_digits_and_exponent(spark):
    cases = {"0.0000000000000000001e19": 1, "\x0012": None, "\t-12.50e+1\n": -125, "1.5e0": None, "9223372036854775807": 2**63 - 1,
             "9223372036854775808": None, "-9223372036854775808.0": -2**63, "+.0": 0, ".": None, "1 2": None, "0e" + "9" * 30: 0,
             "1e-" + "9" * 30: None, "1" + "0" * 40 + "e-40": 1, "٣": None, "12e": None}
    assert dict(zip(cases, _one(spark, cases, coerce_integer), strict=True)) == cases
    named = spark.createDataFrame([(v,) for v in cases], "v string").select("v", coerce_integer("v").alias("n"))
    assert {r["v"]: r["n"] for r in named.collect()} == cases


def test_clock_times_keep_written_time(spark):
    values = ["2024-03-01T23:30:00-03:00", "2024-03-01T23:30:00.987Z", "n/a", "", "2024-02-30T00:00:00Z",
              "01/03/2024 23:30", "2024-03-01", None]
    mar1 = dt.datetime(2024, 3, 1, 23, 30)
    assert _one(spark, values, parse_clock_time) == [mar1, mar1, None, None, None, None, dt.datetime(2024, 3, 1), None]
    assert _one(spark, ["2024-03-01T23:30:00-03:00", "2024-03-01T10:00Z", "2024-03-01T10:00"], utc_offset_minutes) == [-180, 0, None]


def test_literal_repair_quote_aware(spark):
    values = [
        "[{'pessoa': {'id': 7, 'nome': 'Ana'}, 'x': True}]",
        """[{'pessoa': {'id': 7, 'nome': "D'Avila"}}]""",
        "[{'pessoa': {'id': 7, 'nome': None}}]",
        "[{'pessoa': {'id': 7, 'nome': 'a: True'}}]",
        "[{'pessoa': {'id': 9, 'nome': 'K\\xe1tia'}}]",
        "[{'pessoa': {'id': 7", "", "None", "{'pessoa': 1}", "[1] x", "[]",
    ]
    got = _one(spark, values, lambda c: F.to_json(literal_list(c)))
    import json
    parsed = [None if g is None else json.loads(g) for g in got]
    assert parsed[0] == [{"pessoa": {"id": 7, "nome": "Ana"}, "x": True}]
    assert parsed[1][0]["pessoa"]["nome"] == "D'Avila"
    assert parsed[2][0]["pessoa"]["nome"] is None
    assert parsed[3][0]["pessoa"]["nome"] == "a: True"
    assert parsed[4][0]["pessoa"]["nome"] == "Kátia"
    assert parsed[5:10] == [None] * 5
    assert parsed[10] == []


def test_literal_repair_legacy(spark):
    values = [
        "[{'pessoa': {'id': 7, 'nome': 'Ana'}, 'x': True}]",
        """[{'pessoa': {'id': 7, 'nome': "D'Avila"}}]""",
        "[{'pessoa': {'id': 7, 'nome': None}}]",
        "[{'pessoa': {'id': 7, 'nome': 'a: True'}}]",
    ]
    repaired = _one(spark, values, legacy_literal_repair)
    assert repaired[3] == '[{"pessoa": {"id": 7, "nome": "a: true"}}]'
    ok = _one(spark, repaired, lambda c: parse_json_list(c).isNotNull())
    assert ok == [True, False, False, True]


def test_status_and_key(spark):
    assert _one(spark, [1, 2, 6, 9, None], decode_status, "int") == [
        "NOVO CHAMADO", "CONCLUÍDO", "AGUARDANDO RESPONSÁVEL", "SITUAÇÃO DESCONHECIDA", "SITUAÇÃO DESCONHECIDA"]
    df = spark.createDataFrame([(101, 30), (102, None), (103, -5)], "t bigint, p int")
    assert [r[0] for r in df.select(composite_key(F.col("t"), F.col("p"))).collect()] == ["101-30", "102-0", "103--5"]


def test_supporter_lists_are_read_once(spark, capsys):
    rows = spark.createDataFrame([(1, "[{'pessoa': {'id': 7, 'nome': 'Ana'}}]"), (2, "[]] x"), (3, None)],
                                 "id_chamado bigint, apoio string")
    for distinct in (False, True):
        people = supporter_rows(rows, distinct=distinct)
        assert {(r["id_chamado"], r["nome_pessoa_apoio"]) for r in people.collect()} == {(1, "Ana"), (3, None)}
        people.explain()
        assert capsys.readouterr().out.count("parseJson(") == 1
