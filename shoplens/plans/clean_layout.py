"""Move the whole shop into the clean layout and account for every row.

The clean layout is data: how each table's columns are made and which rules its
rows obey. A row is judged in two parts. Rules about the row alone are plain
expressions. For rules about other rows (keys, unique values, references) the
faulty values are collected first, one small table per clean table, so the wide
rows are joined with those few values and shuffled only once, to merge repeats.

References count only if the parent row is kept, so tables are moved parents
first. Categories refer to each other: they start as kept, and the refusals
spread only as far as they must.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoplens.functions.columns import char_length
from shoplens.model import CUSTOMER_STATUS_ROWS
from shoplens.operators.relational import distinct_by
from shoplens.plans.migration import deduplicate_reviews
from shoplens.session import staged
from shoplens.sources.tables import Shop
from shoplens.sources.writers import mark_complete, write_table

#: The column that lists a quarantined row's reasons, each as rule:column.
REASONS = "failed_rules"


@dataclass(frozen=True)
class CleanTable:
    """A clean table: its columns as SQL over the legacy ones, and its rules.

    ``backfill`` replaces NULLs, ``lengths`` limits texts, ``checks`` are
    conditions of which only a false one fails, by the column that they are
    named after; ``faults`` are reasons with conditions over the legacy columns.
    """
    name: str
    source: str
    columns: dict[str, str]
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    backfill: dict[str, str] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    faults: dict[str, str] = field(default_factory=dict)


def _same(*cols: str) -> dict[str, str]:
    return {c: c for c in cols}


_CODES = ", ".join(f"'{code}'" for _, code, _ in CUSTOMER_STATUS_ROWS)
_STATUS_ID = "CASE rtrim(status) " + " ".join(f"WHEN '{code}' THEN {i}L" for i, code, _ in CUSTOMER_STATUS_ROWS) + " END"

#: The clean layout without the customer status lookup, parents before children.
CLEAN_TABLES: tuple[CleanTable, ...] = (
    CleanTable("status_pedido", "status_pedido", {"id": "id_status", **_same("descricao")}, required=("descricao",), lengths={"descricao": 50},
               unique=("descricao",)),
    CleanTable("forma_pagamento", "forma_pagamento", {"id": "id_forma", **_same("descricao")}, required=("descricao",), lengths={"descricao": 50},
               unique=("descricao",)),
    CleanTable("deposito", "deposito", {"id": "id_deposito", **_same("nome", "cidade"), "uf": "rtrim(uf)"}, required=("nome",),
               lengths={"nome": 100, "cidade": 100, "uf": 2}),
    CleanTable("fornecedor", "fornecedor", {"id": "id_fornecedor", **_same("razao_social", "cnpj", "email_contato", "telefone")},
               required=("razao_social", "cnpj"), lengths={"razao_social": 200, "cnpj": 18, "email_contato": 150, "telefone": 20}, unique=("cnpj",)),
    CleanTable("categoria", "categoria", {"id": "cat_id", "nome": "cat_nome", "categoria_pai_id": "cat_pai"}, required=("nome",),
               lengths={"nome": 100}, references={"categoria_pai_id": "categoria"}),
    CleanTable("cupom_desconto", "cupom_desconto",
               {"id": "id_cupom", **_same("codigo", "percentual", "valor_fixo"), "data_validade": "dt_validade", **_same("ativo")},
               required=("codigo",), backfill={"ativo": "true"}, lengths={"codigo": 30}, unique=("codigo",),
               checks={"percentual": "percentual BETWEEN 0 AND 100 AND (percentual IS NULL) <> (valor_fixo IS NULL)", "valor_fixo": "valor_fixo >= 0"}),
    CleanTable("cliente", "tb_cliente",
               {"id": "id_cliente", **_same("nome", "email", "cpf", "telefone"), "data_cadastro": "dt_cadastro", "status_id": _STATUS_ID},
               required=("nome", "email", "data_cadastro"), lengths={"nome": 150, "email": 150, "cpf": 14, "telefone": 20}, unique=("email", "cpf"),
               faults={"not_null:status_id": "status IS NULL", "foreign_key:status_id": f"rtrim(status) NOT IN ({_CODES})"}),
    CleanTable("endereco", "endereco_cliente",
               {"id": "id_endereco", **_same("cliente_id", "logradouro", "numero", "complemento", "bairro", "cidade"), "uf": "rtrim(uf)",
                **_same("cep", "principal")},
               required=("cliente_id", "logradouro", "cidade", "uf", "cep"), backfill={"principal": "false"},
               lengths={"logradouro": 200, "numero": 10, "complemento": 100, "bairro": 100, "cidade": 100, "uf": 2, "cep": 9},
               references={"cliente_id": "cliente"}),
    CleanTable("produto", "produto",
               {"id": "id_produto", "sku": "sku", "nome": "nome_produto",
                **_same("descricao", "categoria_id", "fornecedor_id", "preco_custo", "preco_venda", "ativo"), "data_cadastro": "dt_cadastro"},
               required=("sku", "nome", "preco_custo", "preco_venda", "data_cadastro"), backfill={"ativo": "true"}, lengths={"sku": 50, "nome": 200},
               unique=("sku",), checks={"preco_custo": "preco_custo >= 0", "preco_venda": "preco_venda >= 0"},
               references={"categoria_id": "categoria", "fornecedor_id": "fornecedor"}),
    CleanTable("estoque", "estoque_produto", _same("produto_id", "deposito_id", "qtd_disponivel", "qtd_reservada"), key=("produto_id", "deposito_id"),
               required=("qtd_disponivel", "qtd_reservada"), checks={"qtd_disponivel": "qtd_disponivel >= 0", "qtd_reservada": "qtd_reservada >= 0"},
               references={"produto_id": "produto", "deposito_id": "deposito"}),
    CleanTable("pedido", "pedido",
               {"id": "id_pedido", **_same("cliente_id", "endereco_entrega_id", "status_id"), "data_pedido": "dt_pedido",
                **_same("valor_frete", "valor_desconto"), "observacao": "obs"},
               required=("cliente_id", "endereco_entrega_id", "status_id", "data_pedido"), backfill={"valor_frete": "0", "valor_desconto": "0"},
               checks={"valor_frete": "valor_frete >= 0", "valor_desconto": "valor_desconto >= 0"},
               references={"cliente_id": "cliente", "endereco_entrega_id": "endereco", "status_id": "status_pedido"}),
    CleanTable("item_pedido", "item_pedido",
               {"id": "id_item", **_same("pedido_id", "produto_id", "quantidade"), "preco_unitario_snapshot": "preco_unitario"},
               required=("pedido_id", "produto_id", "quantidade", "preco_unitario_snapshot"),
               checks={"quantidade": "quantidade > 0", "preco_unitario_snapshot": "preco_unitario_snapshot >= 0"},
               references={"pedido_id": "pedido", "produto_id": "produto"}),
    CleanTable("pagamento", "pagamento",
               {"id": "id_pagamento", **_same("pedido_id", "forma_id", "valor"), "data_registro": "coalesce(dt_pagamento, _now)",
                "data_pagamento": "dt_pagamento", **_same("aprovado", "parcelas")},
               required=("pedido_id", "forma_id", "valor"), backfill={"aprovado": "false", "parcelas": "1"},
               checks={"valor": "valor >= 0", "parcelas": "parcelas > 0"}, references={"pedido_id": "pedido", "forma_id": "forma_pagamento"}),
    CleanTable("avaliacao", "avaliacao_produto",
               {"id": "id_avaliacao", **_same("produto_id", "cliente_id", "nota", "comentario"), "data_avaliacao": "dt_avaliacao"},
               required=("produto_id", "cliente_id", "nota", "data_avaliacao"), checks={"nota": "nota BETWEEN 1 AND 5"},
               references={"produto_id": "produto", "cliente_id": "cliente"}),
    CleanTable("pedido_cupom", "pedido_cupom", _same("pedido_id", "cupom_id"), key=("pedido_id", "cupom_id"),
               references={"pedido_id": "pedido", "cupom_id": "cupom_desconto"}),
)
TABLE = {t.name: t for t in CLEAN_TABLES}

REPORT = "table_name string, rows_in bigint, kept bigint, merged bigint, quarantined bigint, backfilled bigint"


def conform(rows: DataFrame, table: CleanTable, now: datetime) -> DataFrame:
    """Legacy rows with the clean columns, and beside them ``_row`` (the stored row's identity), ``_backfilled`` and the row's own faults."""
    stored = [F.col(c) for c in rows.columns]
    # Hashes skip NULLs, so their places are hashed as well.
    content = [*stored, *[c.isNull() for c in stored]]
    identity = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    own = F.array_compact(F.array(*[F.when(F.expr(sql), reason) for reason, sql in table.faults.items()])) if table.faults else F.array().cast("array<string>")
    changed = [F.col(table.columns[c]).isNull() for c in table.backfill]
    legacy = rows.withColumn("_now", F.lit(now).cast("timestamp_ntz"))
    clean = {c: F.expr(sql) for c, sql in table.columns.items()}
    kinds = dict(rows.dtypes)
    clean |= {c: F.coalesce(clean[c], F.expr(value).cast(kinds[table.columns[c]])) for c, value in table.backfill.items()}
    ready = legacy.select(*[c.alias(name) for name, c in clean.items()], identity.alias("_row"),
                          (F.greatest(*changed, F.lit(False)) if changed else F.lit(False)).alias("_backfilled"), own.alias("_own"))
    faults = [F.when(F.col(c).isNull(), f"not_null:{c}") for c in dict.fromkeys([*table.key, *table.required])]
    faults += [F.when(char_length(c) > n, f"length:{c}") for c, n in table.lengths.items()]
    faults += [F.when(~F.expr(sql), f"check:{c}") for c, sql in table.checks.items()]
    return ready.withColumn(REASONS, F.concat("_own", F.array_compact(F.array(*faults)))).drop("_own")


def _value(columns: tuple[str, ...]) -> Column:
    """Key columns as one text; NULL if one of them is."""
    return F.concat(F.col(columns[0]).cast("string"), *[x for c in columns[1:] for x in (F.lit("/"), F.col(c).cast("string"))])


def _set_rules(table: CleanTable) -> dict[str, tuple[str, ...]]:
    """The rules about several rows and the columns that they compare."""
    rules = {f"unique:{table.key[0]}": table.key, **{f"unique:{c}": (c,) for c in table.unique}}
    return rules | {f"foreign_key:{c}": (c,) for c in table.references}


def _faulty_values(rows: DataFrame, table: CleanTable, parents: dict[str, DataFrame]) -> DataFrame:
    """``(rule, value)``: values held by different rows, and references without a kept parent."""
    parts = []
    for rule, columns in _set_rules(table).items():
        values = rows.select(_value(columns).alias("value"), "_row", *columns[:1]).where("value is not null")
        if rule.startswith("unique"):
            found = values.groupBy("value").agg(F.min("_row").alias("a"), F.max("_row").alias("b")).where("a <> b")
        else:
            known = parents[table.references[columns[0]]].select(F.col("id").alias(columns[0]))
            found = values.select("value", columns[0]).distinct().join(known, columns[0], "left_anti")
        parts.append(found.select(F.lit(rule).alias("rule"), "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _settled(rows: DataFrame, column: str) -> DataFrame:
    """The ids of faultless rows whose ancestors by ``column`` are faultless, too; rows that refer to each other may stay."""
    live = staged(rows.where(F.size(REASONS) == 0).select("id", F.col(column).alias("parent")).distinct(), "settled-references")
    left = live.count()
    while True:
        ids = live.select(F.col("id").alias("parent"))
        live = staged(live.where("parent is null").union(live.join(ids, "parent", "left_semi").select("id", "parent")), "settled-references")
        before, left = left, live.count()
        if left == before:
            return live


def judge(rows: DataFrame, table: CleanTable, parents: dict[str, DataFrame]) -> DataFrame:
    """Conformed rows with all their faults; ``parents`` has the kept rows of each table referred to."""
    collided = _faulty_values(rows, CleanTable(table.name, table.source, table.columns, table.key, unique=table.unique), {})
    if table.name in table.references.values():
        column = next(c for c, parent in table.references.items() if parent == table.name)
        first = _with_faults(rows, {r: c for r, c in _set_rules(table).items() if r.startswith("unique")}, staged(collided, "collisions"))
        parents = parents | {table.name: _settled(first, column)}
    return _with_faults(rows, _set_rules(table), staged(_faulty_values(rows, table, parents), "faulty-values"))


def _with_faults(rows: DataFrame, rules: dict[str, tuple[str, ...]], faulty: DataFrame) -> DataFrame:
    """``rows`` with the ``rules`` that they break by one of the ``faulty`` values; a rule that nobody breaks costs no join."""
    broken = {r.rule for r in faulty.select("rule").distinct().collect()}
    rules = {rule: columns for rule, columns in rules.items() if rule in broken}
    if not rules:
        return rows
    out = rows
    for i, (rule, columns) in enumerate(rules.items()):
        few = faulty.where(F.col("rule") == rule).select(F.col("value").alias(f"_v{i}"))
        out = out.join(few, _value(columns) == F.col(f"_v{i}"), "left")
    found = F.array_compact(F.array(*[F.when(F.col(f"_v{i}").isNotNull(), rule) for i, rule in enumerate(rules)]))
    return out.withColumn(REASONS, F.concat(REASONS, found)).drop(*[f"_v{i}" for i in range(len(rules))])


def write_status_lookup(spark, clean: str) -> None:
    """The customer statuses, which the legacy layout keeps as codes."""
    rows = spark.createDataFrame([(i, label) for i, _, label in CUSTOMER_STATUS_ROWS], "id bigint, descricao string")
    write_table(rows, os.path.join(clean, "status_cliente"), description="Customer status lookup")


def migrate(shop: Shop, out: str, now: datetime | None = None, tables: tuple[CleanTable, ...] = CLEAN_TABLES) -> DataFrame:
    """Write the clean tables to ``out/clean``, refused rows with their reasons to ``out/quarantine``, and count.

    Exact repeats merge into one row, and reviews keep one per customer and
    product. Then missing freight, discount, flags and installments take their
    defaults, and rows that break a rule of the clean layout are quarantined.
    The result has per table ``rows_in`` = ``kept`` + ``merged`` +
    ``quarantined``; ``backfilled`` counts the kept rows that took a default.
    A payment without a date is registered at ``now``, the time of the run.
    """
    spark, now, report = shop.spark, now or datetime.now(), []
    clean = os.path.join(out, "clean")
    write_status_lookup(spark, clean)
    parents: dict[str, DataFrame] = {}
    for table in tables:
        stored = shop[table.source]
        rows = staged(deduplicate_reviews(shop), "reviews") if table.name == "avaliacao" else stored
        judged = judge(conform(rows, table, now), table, parents)
        kept, refused = Observation(), Observation()
        good = distinct_by(judged.where(F.size(REASONS) == 0).select(*table.columns, "_backfilled"), list(table.key))
        write_table(good.observe(kept, F.count(F.lit(1)).alias("n"), F.count_if("_backfilled").alias("backfilled")).select(*table.columns),
                    os.path.join(clean, table.name), description=f"Clean {table.name} table")
        bad = judged.where(F.size(REASONS) > 0).dropDuplicates(["_row"])
        write_table(bad.observe(refused, F.count(F.lit(1)).alias("n")).select(*table.columns, REASONS), os.path.join(out, "quarantine", table.name),
                    description=f"Rows refused by the clean {table.name} table, with the rules that they break")
        parents[table.name] = spark.read.parquet(os.path.join(clean, table.name))
        rows_in, n, m = stored.count(), kept.get["n"], refused.get["n"]
        report.append((table.name, rows_in, n, rows_in - n - m, m, kept.get["backfilled"]))
    mark_complete(spark, out, {"tables": [r[0] for r in report]})
    return spark.createDataFrame(report, REPORT)


def legacy_view(spark, clean_folder: str) -> Shop:
    """The clean tables under ``clean_folder`` presented with legacy table and column names.

    Every job written for the legacy layout can then run on migrated data;
    customer status ids are turned back into their codes.
    """
    code = "CASE status_id " + " ".join(f"WHEN {i} THEN '{c}'" for i, c, _ in CUSTOMER_STATUS_ROWS) + " END"
    frames = {}
    for table in CLEAN_TABLES:
        named = {"status" if name == "status_id" and table.name == "cliente" else "uf" if name == "uf" else sql: name
                 for name, sql in table.columns.items() if name != "data_registro"}
        rows = spark.read.parquet(os.path.join(clean_folder, table.name))
        frames[table.source] = rows.select(*[F.expr(code if legacy == "status" else name).alias(legacy) for legacy, name in named.items()])
    return Shop(spark, None, frames)


# DuckDB statement restating the counts.

CLEAN_LAYOUT_MIGRATION_COUNTS_SQL = """
WITH RECURSIVE
s AS (SELECT DISTINCT * FROM status_pedido), k_s AS (
  SELECT *, false AS b FROM s QUALIFY length(descricao) <= 50 AND COUNT(*) OVER (PARTITION BY id_status) = 1 AND COUNT(*) OVER (PARTITION BY descricao) = 1),
f AS (SELECT DISTINCT * FROM forma_pagamento), k_f AS (
  SELECT *, false AS b FROM f QUALIFY length(descricao) <= 50 AND COUNT(*) OVER (PARTITION BY id_forma) = 1 AND COUNT(*) OVER (PARTITION BY descricao) = 1),
d AS (SELECT DISTINCT * FROM deposito), k_d AS (
  SELECT *, false AS b FROM d QUALIFY length(nome) <= 100 AND coalesce(length(cidade) <= 100, true) AND coalesce(length(rtrim(uf)) <= 2, true)
    AND COUNT(*) OVER (PARTITION BY id_deposito) = 1),
n AS (SELECT DISTINCT * FROM fornecedor), k_n AS (
  SELECT *, false AS b FROM n QUALIFY length(razao_social) <= 200 AND length(cnpj) <= 18 AND coalesce(length(email_contato) <= 150, true)
    AND coalesce(length(telefone) <= 20, true) AND COUNT(*) OVER (PARTITION BY id_fornecedor) = 1 AND COUNT(*) OVER (PARTITION BY cnpj) = 1),
g AS (SELECT DISTINCT * FROM categoria), ok_g AS (
  SELECT * FROM g QUALIFY length(cat_nome) <= 100 AND COUNT(*) OVER (PARTITION BY cat_id) = 1),
lost_g AS (SELECT cat_id FROM ok_g WHERE cat_pai IS NOT NULL AND cat_pai NOT IN (SELECT cat_id FROM ok_g)
           UNION SELECT c.cat_id FROM ok_g c JOIN lost_g p ON c.cat_pai = p.cat_id),
k_g AS (SELECT *, false AS b FROM ok_g WHERE cat_id NOT IN (SELECT cat_id FROM lost_g)),
u AS (SELECT DISTINCT * FROM cupom_desconto), k_u AS (
  SELECT *, ativo IS NULL AS b FROM u QUALIFY length(codigo) <= 30 AND (percentual IS NULL) <> (valor_fixo IS NULL)
    AND coalesce(percentual BETWEEN 0 AND 100, true) AND coalesce(valor_fixo >= 0, true)
    AND COUNT(*) OVER (PARTITION BY id_cupom) = 1 AND COUNT(*) OVER (PARTITION BY codigo) = 1),
c AS (SELECT DISTINCT * FROM tb_cliente), k_c AS (
  SELECT *, false AS b FROM c QUALIFY length(nome) <= 150 AND length(email) <= 150 AND coalesce(length(cpf) <= 14, true)
    AND coalesce(length(telefone) <= 20, true) AND dt_cadastro IS NOT NULL AND rtrim(status) IN ('A', 'I', 'B')
    AND COUNT(*) OVER (PARTITION BY id_cliente) = 1 AND COUNT(*) OVER (PARTITION BY email) = 1
    AND (cpf IS NULL OR COUNT(*) OVER (PARTITION BY cpf) = 1)),
a AS (SELECT DISTINCT * FROM endereco_cliente), k_a AS (
  SELECT *, principal IS NULL AS b FROM a QUALIFY length(logradouro) <= 200 AND length(cidade) <= 100 AND length(rtrim(uf)) <= 2 AND length(cep) <= 9
    AND coalesce(length(numero) <= 10, true) AND coalesce(length(complemento) <= 100, true) AND coalesce(length(bairro) <= 100, true)
    AND cliente_id IN (SELECT id_cliente FROM k_c) AND COUNT(*) OVER (PARTITION BY id_endereco) = 1),
p AS (SELECT DISTINCT * FROM produto), k_p AS (
  SELECT *, ativo IS NULL AS b FROM p QUALIFY length(sku) <= 50 AND length(nome_produto) <= 200 AND preco_custo >= 0 AND preco_venda >= 0
    AND dt_cadastro IS NOT NULL AND (categoria_id IS NULL OR categoria_id IN (SELECT cat_id FROM k_g))
    AND (fornecedor_id IS NULL OR fornecedor_id IN (SELECT id_fornecedor FROM k_n))
    AND COUNT(*) OVER (PARTITION BY id_produto) = 1 AND COUNT(*) OVER (PARTITION BY sku) = 1),
e AS (SELECT DISTINCT * FROM estoque_produto), k_e AS (
  SELECT *, false AS b FROM e QUALIFY qtd_disponivel >= 0 AND qtd_reservada >= 0 AND produto_id IN (SELECT id_produto FROM k_p)
    AND deposito_id IN (SELECT id_deposito FROM k_d) AND COUNT(*) OVER (PARTITION BY produto_id, deposito_id) = 1),
o AS (SELECT DISTINCT * FROM pedido), k_o AS (
  SELECT *, valor_frete IS NULL OR valor_desconto IS NULL AS b FROM o QUALIFY dt_pedido IS NOT NULL AND coalesce(valor_frete >= 0, true)
    AND coalesce(valor_desconto >= 0, true) AND cliente_id IN (SELECT id_cliente FROM k_c) AND status_id IN (SELECT id_status FROM k_s)
    AND endereco_entrega_id IN (SELECT id_endereco FROM k_a) AND COUNT(*) OVER (PARTITION BY id_pedido) = 1),
l AS (SELECT DISTINCT * FROM item_pedido), k_l AS (
  SELECT *, false AS b FROM l QUALIFY quantidade > 0 AND preco_unitario >= 0 AND pedido_id IN (SELECT id_pedido FROM k_o)
    AND produto_id IN (SELECT id_produto FROM k_p) AND COUNT(*) OVER (PARTITION BY id_item) = 1),
m AS (SELECT DISTINCT * FROM pagamento), k_m AS (
  SELECT *, aprovado IS NULL OR parcelas IS NULL AS b FROM m QUALIFY valor >= 0 AND coalesce(parcelas > 0, true)
    AND pedido_id IN (SELECT id_pedido FROM k_o) AND forma_id IN (SELECT id_forma FROM k_f) AND COUNT(*) OVER (PARTITION BY id_pagamento) = 1),
r AS (SELECT DISTINCT * FROM avaliacao_produto
      QUALIFY row_number() OVER (PARTITION BY cliente_id, produto_id ORDER BY dt_avaliacao DESC NULLS LAST, id_avaliacao DESC) = 1), k_r AS (
  SELECT *, false AS b FROM r QUALIFY nota BETWEEN 1 AND 5 AND dt_avaliacao IS NOT NULL AND cliente_id IN (SELECT id_cliente FROM k_c)
    AND produto_id IN (SELECT id_produto FROM k_p) AND COUNT(*) OVER (PARTITION BY id_avaliacao) = 1),
x AS (SELECT DISTINCT * FROM pedido_cupom), k_x AS (
  SELECT *, false AS b FROM x WHERE pedido_id IN (SELECT id_pedido FROM k_o) AND cupom_id IN (SELECT id_cupom FROM k_u))
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {source}) AS rows_in, (SELECT COUNT(*) FROM k_{t}) AS kept, "
    f"(SELECT COUNT(*) FROM {source}) - (SELECT COUNT(*) FROM {t}) AS merged, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM k_{t}) AS quarantined, "
    f"(SELECT COUNT(*) FROM k_{t} WHERE b) AS backfilled"
    for t, (name, source) in zip("sfdngucapeolmrx", ((t.name, t.source) for t in CLEAN_TABLES)))
