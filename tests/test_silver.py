import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row

from helpdesk_lake.plans import silver
from helpdesk_lake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from helpdesk_lake.session import Inputs, new_store

import reference


def _bronze(spark, tickets):
    rows = []
    for t in tickets:
        base = {name: None for name in BRONZE_SCHEMA.fieldNames()}
        base.update(t)
        rows.append(tuple(base[n] for n in BRONZE_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _sup(*people):
    return "[" + ", ".join(
        "{'pessoa': {" + (f"'id': {pid}" if pid is not None else "'id': None")
        + (f", 'nome': '{name}'" if name is not None else "") + "}, 'principal': False}"
        for pid, name in people
    ) + "]"


NAMES = {10: "ana", 20: "bruno", 30: "carla", 99: "davi", 1: "sys", 41: "bot"}


def _ticket(tid, req, asg, status, opened, resolved, apoio):
    return dict(
        id_chamado=tid, titulo=f"t{tid}", situacao=status, tipo_origem="HELPDESK_API",
        solicitante_id=req, solicitante_nome=NAMES.get(req), responsavel_id=asg,
        responsavel_nome=NAMES.get(asg), apoio=apoio, assunto_id="5", assunto_nome="s",
        aberto=dt.datetime.fromisoformat(opened) if opened else None,
        resolvido=dt.datetime.fromisoformat(resolved) if resolved else None,
    )


@pytest.fixture
def golden(spark):
    tickets = [
        _ticket(101, 10, 20, 3, "2024-03-01 10:00", "2024-03-05 09:00", _sup((30, "carla"), (99, "davi"))),
        _ticket(102, 99, 10, 1, "2024-03-02 10:00", None, "[]"),
        _ticket(103, 10, 20, None, None, None, None),
        _ticket(104, 1, 20, 1, "2024-03-02 10:00", None, "[]"),
        _ticket(105, 10, None, 1, "2024-03-02 10:00", None, "[]"),
        _ticket(106, 10, 20, 1, "2024-03-02 10:00", None, _sup((41, "bot"))),
        _ticket(107, 10, 20, 4, "2024-03-02 10:00", None, _sup((41, "bot"), (20, "bruno"))),
        _ticket(108, 10, 20, 2, "2024-03-02 10:00", None, _sup((10, "ana"), (10, "ana"))),
        _ticket(109, 10, 20, 9, "2024-03-02 10:00", None, _sup((99, None))),
        _ticket(110, 10, 41, 1, "2024-03-02 10:00", None, "[]"),
    ]
    directory = spark.createDataFrame(
        [(10, "Ana Souza", "TI"), (20, "Bruno Lima", None), (30, None, "RH")],
        "id_pessoa int, nome_oficial string, departamento_nome string",
    )
    return _bronze(spark, tickets), directory


def test_golden_fact(spark, golden):
    bronze, directory = golden
    got = {r["id_fato_chamado"]: r for r in silver.silver_fact(bronze, directory).collect()}
    assert sorted(got) == ["101-30", "101-99", "102-0", "103-0", "107-20", "108-10", "109-99"]
    assert got["101-30"]["data_referencia"] == dt.date(2024, 3, 5)
    assert (got["101-30"]["nome_apoio"], got["101-30"]["departamento_apoio_nome"]) == ("carla", "RH")
    assert (got["101-99"]["nome_apoio"], got["101-99"]["departamento_apoio_nome"]) == ("davi", "Departamento não informado")
    assert (got["101-30"]["responsavel_nome"], got["101-30"]["departamento_responsavel_nome"]) == ("Bruno Lima", "Não Informado")
    assert (got["102-0"]["solicitante_nome"], got["102-0"]["departamento_solicitante_nome"]) == ("davi", "Não Informado")
    assert got["102-0"]["nome_apoio"] is None and got["102-0"]["departamento_apoio_nome"] is None
    assert got["103-0"]["data_referencia"] == dt.date(1900, 1, 1)
    assert got["103-0"]["situacao_nome"] == "SITUAÇÃO DESCONHECIDA"
    assert got["107-20"]["nome_apoio"] == "Bruno Lima"
    assert got["109-99"]["nome_apoio"] == "Nome não informado"


def test_golden_literal_path_gives_zero_keys(spark, golden):
    bronze, directory = golden
    fact = silver.silver_fact(bronze, directory, silver.SilverOptions(person_key="pessapoiooa"))
    keys = sorted(r[0] for r in fact.select("id_fato_chamado").collect())
    assert keys == ["101-0", "102-0", "103-0", "106-0", "107-0", "108-0", "109-0"]


def test_refresh_refuses_collisions_and_keeps_old_table(spark, golden):
    bronze, directory = golden
    store = new_store(spark, "test-refresh")
    first = silver.refresh(store, silver.silver_fact_wide(bronze, directory))
    assert first.refreshed
    before = sorted(tuple(r) for r in store.read(silver.SILVER_TABLE).collect())
    twice = directory.unionByName(directory.where("id_pessoa = 10"))
    second = silver.refresh(store, silver.silver_fact_wide(bronze, twice))
    assert not second.refreshed and "repeated fact keys" in second.problems
    assert sorted(tuple(r) for r in store.read(silver.SILVER_TABLE).collect()) == before


def test_fact_matches_reference(spark, tables):
    inputs = Inputs(spark, tables)
    got = Counter(tuple(r) for r in silver.silver_fact(inputs.bronze, inputs.directory).collect())
    want = Counter(reference.silver_fact(tables))
    assert got == want


def test_literal_path_matches_reference(spark, tables):
    inputs = Inputs(spark, tables)
    options = silver.SilverOptions(person_key="pessapoiooa")
    got = Counter(tuple(r) for r in silver.silver_fact(inputs.bronze, inputs.directory, options).collect())
    assert got == Counter(reference.silver_fact(tables, key="pessapoiooa"))


def test_fact_has_no_python_udf_or_cartesian_product(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    plan = silver.silver_fact(inputs.bronze, inputs.directory)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
