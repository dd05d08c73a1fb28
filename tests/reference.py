"""Plain-Python versions of the pipeline rules, used as independent checks.

Everything here runs on the driver over small test tables only.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
EXCLUDED = {1, 41}
STATUS = {1: "NOVO CHAMADO", 2: "CONCLUÍDO", 3: "RESOLVIDO", 4: "EM ANDAMENTO",
          5: "AGUARDANDO SOLICITANTE", 6: "AGUARDANDO RESPONSÁVEL"}
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?")
NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_int(x):
    if x is None:
        return None
    s = str(x).strip(" \t\n\r\f\v")
    if not NUM.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**63) <= i < 2**63 else None


def to_int32(x):
    i = to_int(x)
    return i if i is not None and INT32[0] <= i <= INT32[1] else None


def to_time(x):
    if x is None:
        return None
    m = ISO.fullmatch(str(x).strip(" \t\n\r\f\v"))
    if not m:
        return None
    date, hh, mi, ss, _ = m.groups()
    try:
        return dt.datetime.fromisoformat(f"{date} {hh or '00'}:{mi or '00'}:{ss or '00'}")
    except ValueError:
        return None


def read_list(text):
    """Python or JSON literal text holding exactly one list, else None."""
    t = text.strip(" \t\r\n")
    for parse in (json.loads, ast.literal_eval):
        try:
            v = parse(t)
        except Exception:
            continue
        return v if isinstance(v, list) else None
    return None


def person(e, key="pessoa"):
    p = e.get(key) if isinstance(e, dict) else None
    if not isinstance(p, dict):
        return None, None
    pid = p.get("id")
    pid = None if isinstance(pid, (bool, dict, list)) else to_int32(pid)
    name = p.get("nome")
    if isinstance(name, bool) or not isinstance(name, (str, int, float)):
        name = None
    elif not isinstance(name, str):
        name = str(name)
    return pid, name


def silver_fact(folder, key="pessoa"):
    directory = {}
    for d in rows(folder, "people_directory"):
        directory.setdefault(d["id_pessoa"], []).append((d["nome_oficial"], d["departamento_nome"]))
    out = []
    for b in rows(folder, "bronze_tickets"):
        req, asg = b["solicitante_id"], b["responsavel_id"]
        if req is None or asg is None or req in EXCLUDED or asg in EXCLUDED:
            continue
        if b["apoio"] is None:
            people = [(None, None)]
        else:
            lst = read_list(b["apoio"])
            if lst is None:
                continue
            people = [person(e, key) for e in lst] or [(None, None)]
        seen, distinct = set(), []
        for p in people:
            if p not in seen:
                seen.add(p)
                distinct.append(p)
        date = (b["resolvido"] or b["aberto"])
        date = date.date() if date else dt.date(1900, 1, 1)
        for sid, sname in distinct:
            if (sid or 0) in EXCLUDED:
                continue
            for rn, rd in directory.get(req, [(None, None)]):
                for sn, sd in directory.get(sid, [(None, None)]) if sid is not None else [(None, None)]:
                    for an, ad in directory.get(asg, [(None, None)]):
                        out.append((
                            f"{b['id_chamado']}-{sid if sid is not None else 0}", b["id_chamado"], b["titulo"],
                            date, to_int32(b["assunto_id"]), b["assunto_nome"], b["situacao"],
                            STATUS.get(b["situacao"], "SITUAÇÃO DESCONHECIDA"),
                            req, rn if rn is not None else b["solicitante_nome"], rd if rd is not None else "Não Informado",
                            asg, an if an is not None else b["responsavel_nome"], ad if ad is not None else "Não Informado",
                            sid,
                            None if sid is None else (sn if sn is not None else (sname if sname is not None else "Nome não informado")),
                            None if sid is None else (sd if sd is not None else "Departamento não informado"),
                            b["tipo_origem"],
                        ))
    return out


KNOWN = {"id", "titulo", "tipo", "situacao", "aberto", "resolvido", "concluido", "resolverPlanejado",
         "resolverEstipulado", "primeiraInteracao", "ultimaAlteracao", "avaliacaoNota",
         "avaliacaoObservacao", "countInteracaoPublico", "countInteracaoInterno", "solicitante",
         "responsavel", "unidade", "departamento", "assunto", "apoio", "etiqueta"}
OBJECTS = ["solicitante", "responsavel", "unidade", "departamento", "assunto"]
TIMES = ["aberto", "resolvido", "concluido", "resolverPlanejado", "resolverEstipulado",
         "primeiraInteracao", "ultimaAlteracao"]
INTS = ["tipo", "situacao", "countInteracaoPublico", "countInteracaoInterno",
        "solicitante_id", "responsavel_id", "unidade_id"]
INT32_CHECKED = ["id_chamado"] + INTS
TEXTS = ["titulo", "avaliacaoNota", "avaliacaoObservacao"] + [f"{o}_nome" for o in OBJECTS]


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return v if isinstance(v, str) else str(v)
    return json.dumps(v)


def classify(status, body):
    if status is None or status != 200:
        return "status", None
    try:
        obj = json.loads(body)
    except Exception:
        return "unparsable", None
    if not isinstance(obj, dict):
        return "unparsable", None
    data = obj.get("data")
    if data is None:
        return "empty", None
    if not isinstance(data, list):
        return "bad_data", None
    return ("good", data) if data else ("empty", None)


def page_runs(folder, partial=False):
    """sync_id -> (complete, stop_page, [(page, pos, element)]) as a paged scan sees it."""
    chosen = {}
    for r in {r["fetch_id"]: r for r in rows(folder, "ticket_pages")}.values():
        k = (r["sync_id"], r["page"])
        if k not in chosen or r["fetch_id"] > chosen[k]["fetch_id"]:
            chosen[k] = r
    runs = {}
    for sync in sorted({s for s, _ in chosen}):
        classes = {p: classify(r["http_status"], r["body"]) for (s, p), r in chosen.items() if s == sync}
        stop = 0
        while stop in classes and classes[stop][0] == "good":
            stop += 1
        complete = stop in classes and classes[stop][0] == "empty"
        recs = [(p, i, e) for p in range(stop) for i, e in enumerate(classes[p][1])] if (complete or partial) else []
        runs[sync] = (complete, stop, recs)
    return runs


def stage(e, lists_as_json_text=True):
    g = (lambda k: e.get(k)) if isinstance(e, dict) else (lambda k: None)
    row = {"id_chamado": to_int(text(g("id")))}
    for name in ["titulo", "avaliacaoNota", "avaliacaoObservacao"]:
        row[name] = text(g(name))
    for name in ["tipo", "situacao", "countInteracaoPublico", "countInteracaoInterno"]:
        row[name] = to_int(text(g(name)))
    for name in TIMES:
        row[name] = to_time(text(g(name)))
    for o in OBJECTS:
        obj = g(o) if isinstance(g(o), dict) else {}
        i = to_int(text(obj.get("id")))
        row[f"{o}_id"] = (None if i is None else str(i)) if o in ("departamento", "assunto") else i
        row[f"{o}_nome"] = text(obj.get("nome"))
    row["apoio"], row["etiqueta"] = text(g("apoio")), text(g("etiqueta"))
    row["tipo_origem"] = "HELPDESK_API"
    return row


def source_key(col):
    if col == "tipo_origem":
        return None
    for o in OBJECTS:
        if col.startswith(o + "_"):
            return o
    return col


def misfit(row):
    return any(row[c] is not None and not (INT32[0] <= row[c] <= INT32[1]) for c in INT32_CHECKED)


def unknown(e):
    if not isinstance(e, dict):
        return []
    out = [k for k in e if k not in KNOWN]
    for o in OBJECTS:
        if isinstance(e.get(o), dict):
            out += [f"{o}_{k}" for k in e[o] if k not in ("id", "nome")]
    return out


def bronze_sync(folder, columns, partial=False, drop_unknown=False):
    state = {r["id_chamado"]: r for r in rows(folder, "bronze_tickets")}
    for sync, (complete, stop, recs) in page_runs(folder, partial).items():
        if not recs:
            continue
        staged = [(p, i, e, stage(e)) for p, i, e in recs]
        if not drop_unknown and any(unknown(e) for _, _, e, _ in staged):
            continue
        if any(s["id_chamado"] is None or misfit(s) for *_, s in staged):
            continue
        keys = set().union(*[set(e) if isinstance(e, dict) else set() for _, _, e, _ in staged])
        for p, i, e, s in sorted(staged, key=lambda x: (x[0], x[1])):
            row = dict(state.get(s["id_chamado"]) or {c: None for c in columns})
            for c in columns:
                if c == "id_chamado" or source_key(c) is None or source_key(c) in keys:
                    row[c] = s[c]
            state[s["id_chamado"]] = row
    return state


def feed_records(folder):
    seen = {}
    for r in rows(folder, "ticket_feed"):
        seen[r["record_id"]] = r
    return sorted(seen.values(), key=lambda r: (r["sync_id"], r["page"], r["pos"], r["record_id"]))


def feed_stage(r):
    t = dict(r["ticket"])
    return stage(t)


def latest_state(folder):
    out = {}
    for r in feed_records(folder):
        s = feed_stage(r)
        if s["id_chamado"] is None or misfit(s):
            continue
        out[s["id_chamado"]] = s
    return out


def same_value(a, b):
    if isinstance(a, str) and isinstance(b, str) and a != b:
        try:
            return json.loads(a) == json.loads(b)
        except Exception:
            return False
    return a == b
